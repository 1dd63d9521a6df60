"""Yearly counts, zero filling and the least-squares slope.

Every street name, number, date and line here is made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from curbtally.operators.trends import (
    collect_year_series,
    complete_report,
    join_all_segments,
    ols_trend,
    per_segment_counts,
    sort_by_key,
    zero_fill_years,
)
from curbtally.schemas import SEGMENT_DATE_SCHEMA


def counts_df(spark, per_id):
    rows = [(pid, 2015 + i, n) for pid, ns in per_id.items() for i, n in enumerate(ns) if n]
    return spark.createDataFrame(rows, "physical_id bigint, year int, n bigint")


@pytest.mark.parametrize("counts, slope", [
    ([0, 0, 0, 2, 3], 1.0),
    ([0, 1, 2, 0, 0], 1.0),
    ([0, 1, 2, 3, 0], 1.0),
    ([0, 0, 3, 2, 1], -1.0),      # fitting the zero years too would give 0.4
    ([100, 200, 300, 400, 500], 100.0),
    ([500, 400, 300, 200, 100], -100.0),
    ([0, 0, 7, 0, 0], 0.0),
])
def test_slope_uses_only_years_with_violations(spark, counts, slope):
    out = ols_trend(counts_df(spark, {1: counts})).collect()[0]
    assert out["ols_coef"] == slope
    assert out["n_years"] == sum(1 for c in counts if c)


def test_doubling_counts_doubles_slope(spark):
    base = ols_trend(counts_df(spark, {1: [0, 1, 3, 0, 2]})).collect()[0]["ols_coef"]
    doubled = ols_trend(counts_df(spark, {1: [0, 2, 6, 0, 4]})).collect()[0]["ols_coef"]
    assert doubled == 2 * base


def test_zero_fill_ignores_other_years(spark):
    rows = spark.createDataFrame([(7, 2014, 3), (8, 2016, 2), (8, 2019, 1)], "physical_id bigint, year int, n bigint")
    got = {r["physical_id"]: tuple(r[1:]) for r in zero_fill_years(rows).collect()}
    assert got == {7: (0, 0, 0, 0, 0), 8: (0, 2, 0, 0, 1)}


def test_series_and_order(spark):
    rows = spark.createDataFrame([(10, 2017, 1), (9, 2016, 4), (10, 2015, 2), (9, 2013, 1)],
                                 "physical_id bigint, year int, n bigint")
    series = {r["physical_id"]: [tuple(x) for x in r["series"]] for r in collect_year_series(rows).collect()}
    assert series == {9: [(2013, 1), (2016, 4)], 10: [(2015, 2), (2017, 1)]}
    ordered = [(r["physical_id"], r["year"]) for r in sort_by_key(rows).collect()]
    assert ordered == [(9, 2013), (9, 2016), (10, 2015), (10, 2017)]


def test_every_segment_reported_with_zeros(spark):
    # Made-up segments: one without violations, one with a single year, one that falls and one known nowhere else.
    ids = spark.createDataFrame([(5,), (6,), (7,)], "physical_id bigint")
    rows = spark.createDataFrame([(6, 2019, 8), (7, 2015, 9), (7, 2017, 5), (7, 2019, 1), (99, 2016, 3)],
                                 "physical_id bigint, year int, n bigint")
    got = {r["physical_id"]: tuple(r[1:]) for r in complete_report(ids, per_segment_counts(rows)).collect()}
    assert got == {5: (0, 0, 0, 0, 0, 0.0), 6: (0, 0, 0, 0, 8, 0.0), 7: (9, 0, 5, 0, 1, -2.0)}


def test_join_all_segments_keeps_only_known_ids(spark):
    ids = spark.createDataFrame([(1,), (2,)], "physical_id bigint")
    dates = spark.createDataFrame(
        [(1, "01/02/2016"), (1, "01/02/2016"), (1, "2016-01-02"), (3, "05/05/2017"), (2, None), (1, "07/01/2014")],
        SEGMENT_DATE_SCHEMA)
    got = {r["physical_id"]: tuple(r[1:]) for r in join_all_segments(ids, dates).collect()}
    assert got == {1: (0, 2, 0, 0, 0), 2: (0, 0, 0, 0, 0)}


def test_late_file_records_fiscal_boundary(spark):
    from builders import vio, violations_df
    from curbtally.operators.violations import late_file_records

    rows = [vio("06/30/2017", "NY", "1", "A", src_file="pv_fy2017_00.csv"),   # fiscal 2017: its own
            vio("07/01/2017", "NY", "1", "A", src_file="pv_fy2017_00.csv"),   # fiscal 2018: later
            vio("06/30/2016", "NY", "1", "A", src_file="pv_fy2017_00.csv"),   # fiscal 2016: earlier
            vio("2017-01-01", "NY", "1", "A", src_file="pv_fy2017_00.csv"),   # not a date
            vio("01/01/2017", "NY", "1", "A", src_file="other.csv")]          # file without a fiscal year
    got = {r["src_file"]: tuple(r[1:]) for r in late_file_records(violations_df(spark, rows)).collect()}
    assert got == {"pv_fy2017_00.csv": (2017, 4, 3, 1, 1), "other.csv": (None, 1, 1, 0, 0)}


def test_borough_year_trend(spark):
    from builders import seg, segments_df, vio, violations_df
    from curbtally.operators.segments import clean_segments
    from curbtally.operators.trends import borough_year_trend
    from curbtally.operators.violations import clean_violations

    segs = clean_segments(segments_df(spark, [seg("1", 1, "OAK ST", "1"), seg("2", 2, "ELM ST", "2")]))
    vios = [vio("01/02/2016", "NY", "4", "OAK ST"), vio("01/02/2018", "NY", "4", "OAK ST"),
            vio("01/02/2018", "NY", "6", "OAK ST"), vio("01/02/2017", "BX", "5", "ELM ST"),
            vio("01/02/2017", "BX", "500", "ELM ST")]                          # no fit: not counted
    got = {r["borocode"]: tuple(r[1:]) for r in borough_year_trend(clean_violations(violations_df(spark, vios)), segs).collect()}
    assert got == {1: (0, 1, 0, 2, 0, 0.5), 2: (0, 0, 1, 0, 0, 0.0)}


def test_fleet_plate_share(spark):
    from builders import seg, segments_df, vio, violations_df
    from curbtally.operators.segments import clean_segments
    from curbtally.operators.trends import fleet_plate_share

    segs = clean_segments(segments_df(spark, [seg("1", 1, "OAK ST", "1"), seg("2", 2, "ELM ST", "1")]))
    vios = ([vio("01/02/2016", "NY", "4", "OAK ST", plate_id="FLEET1")] * 2
            + [vio("01/02/2013", "NY", "4", "OAK ST", plate_id="FLEET1")]      # not counted, still a record
            + [vio("01/02/2016", "NY", "4", "OAK ST", plate_id="CAR1"),
               vio("01/02/2016", "NY", "6", "ELM ST", plate_id="CAR2"),
               vio("01/02/2016", "NY", "8", "ELM ST", plate_id=None)])
    got = {r["physical_id"]: tuple(r[1:]) for r in
           fleet_plate_share(violations_df(spark, vios), segs, min_violations=3).collect()}
    assert got == {1: (3, 2, 2 / 3), 2: (2, 0, 0.0)}
