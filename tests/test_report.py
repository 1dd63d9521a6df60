"""The end-to-end report on built rows, and the laws it must keep.

Every street name, number, date and line here is made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from builders import seg, segments_df, vio, violations_df
from curbtally.plans.report import violation_trend_report
from curbtally.operators.trends import COUNT_COLUMNS


def build(spark):
    segs = [seg("1", 1, "OAK ST", "1", "1", "99", "2", "98"),
            seg("2", 2, "OAK ST", "1", "101", "199", "100", "198"),
            seg("3", 3, "ELM AV", "2", "1", "49", "2", "48", full="ELM AVENUE"),
            seg("0", 4, "BAY ST", "5"),
            seg("4", 5, "BAY ST", "5"),
            seg("5", 6, "GHOST LN", None),
            seg("PHYSICALID", 7, "ST_LABEL", "BOROCODE"),
            seg("2", 8, "ELM AV", "2")]
    vios = [vio("01/05/2016", "NY", "10", "OAK ST"), vio("01/05/2016", "NY", "10", "oak st"),
            vio("03/05/2017", "NY", "110", "Oak St"), vio("03/05/2018", "NY", "12", "OAK ST"),
            vio("03/05/2019", "BX", "3", "elm avenue"), vio("03/05/2015", "BX", "3", "ELM AV"),
            vio("03/05/2016", "R", "10", "BAY ST"),          # fits 0 and 4: 0 wins and is dropped
            vio("03/05/2014", "NY", "10", "OAK ST"),         # year out of range
            vio("Issue Date", "Violation County", "House Number", "Street Name"),
            vio("03/05/2016", "BK", "10", "OAK ST"),         # unknown county
            vio("03/05/2016", "NY", "12A", "OAK ST")]        # bad house number
    return segments_df(spark, segs), violations_df(spark, vios)


def as_dict(df):
    return {r["physical_id"]: tuple(r[1:]) for r in df.collect()}


def test_report_rows(spark):
    segs, vios = build(spark)
    got = as_dict(violation_trend_report(segs, vios))
    assert got == {
        0: (0, 0, 0, 0, 0, 0.0),
        1: (0, 2, 0, 1, 0, -0.5),
        2: (0, 0, 1, 0, 0, 0.0),
        3: (1, 0, 0, 0, 1, 0.0),
        4: (0, 0, 0, 0, 0, 0.0),
        5: (0, 0, 0, 0, 0, 0.0),
    }


def test_laws(spark):
    segs, vios = build(spark)
    once = violation_trend_report(segs, vios)
    twice = violation_trend_report(segs, vios.unionByName(vios))
    a, b = as_dict(once), as_dict(twice)
    assert a.keys() == b.keys()
    for pid in a:
        assert b[pid][:5] == tuple(2 * c for c in a[pid][:5])
        assert b[pid][5] == 2 * a[pid][5]
    upper = violation_trend_report(segs, vios.withColumn("street_name", F.upper("street_name")))
    assert as_dict(upper) == a
    spread = violation_trend_report(segs.repartition(5), vios.repartition(7, "house_number"))
    assert as_dict(spread) == a
    total = once.select(sum(F.col(c) for c in COUNT_COLUMNS).alias("t")).agg(F.sum("t")).first()[0]
    assert total == 6
