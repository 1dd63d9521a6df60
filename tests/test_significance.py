"""Trends tested against chance, and comparisons of two segment releases. All values are made up."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from builders import seg, segments_df, vio, violations_df
from curbtally.operators.recovery import centerline_update_impact, nearest_range_suggestions
from curbtally.operators.segments import clean_segments
from curbtally.operators.significance import forecast_errors, trend_forecast_backtest, trend_significance
from curbtally.operators.violations import clean_violations
from curbtally.schemas import REPORT_SCHEMA


def test_forecasts_use_earlier_years_only(spark):
    rows = [(1, 10, 0, 14, 20, 5, 0.0), (2, 0, 0, 3, 0, 9, 0.0), (3, 1, 2, 0, 0, 0, 0.0)]
    found = {(row["physical_id"], row["target_year"]): tuple(row)[2:] for row in trend_forecast_backtest(spark.createDataFrame(rows, REPORT_SCHEMA)).collect()}
    assert found[1, 2018] == (16.0, 20, 14, 4.0, 6)
    assert found[3, 2017] == (3.0, 0, 2, 3.0, 2)
    assert found.keys() == {(1, 2018), (1, 2019), (3, 2017), (3, 2018), (3, 2019)}
    later = [(*row[:4], 99, 98, 0.0) for row in rows]
    again = trend_forecast_backtest(spark.createDataFrame(later, REPORT_SCHEMA)).where("target_year = 2018").collect()
    assert {row["physical_id"]: row["forecast"] for row in again} == {1: 16.0, 3: found[3, 2018][0]}
    errors = {row["target_year"]: row["mean_last_error"] for row in forecast_errors(trend_forecast_backtest(spark.createDataFrame(rows, REPORT_SCHEMA))).collect()}
    assert errors == {2017: 2.0, 2018: 3.0, 2019: 7.5}


def test_significance_equals_the_formulas(spark):
    draw = random.Random(8)
    counts = {pid: [draw.randint(0, 9) * draw.randint(0, 3) for _ in range(5)] for pid in range(1, 60)}
    counts |= {60: counts[1], 61: [0] * 5, 62: [4, 0, 0, 0, 0]}
    borough = {pid: pid % 3 + 1 for pid in counts} | {60: borough_of_first(1), 62: 5}
    report = spark.createDataFrame([(pid, *row, 0.0) for pid, row in counts.items()], REPORT_SCHEMA)
    segments = clean_segments(segments_df(spark, [seg(str(pid), pid, "A ST", str(code)) for pid, code in borough.items()]))
    found = {row["physical_id"]: row for row in trend_significance(report, segments).collect()}
    assert found.keys() == {pid for pid, row in counts.items() if sum(row)}
    p_values = {}
    for pid in found:
        share = [sum(counts[other][y] for other in counts if borough[other] == borough[pid]) for y in range(5)]
        mean = sum(n * y for y, n in enumerate(share)) / sum(share)
        spread = sum(n * (y - mean) ** 2 for y, n in enumerate(share)) / sum(share)
        z = sum(n * (y - mean) for y, n in enumerate(counts[pid])) / math.sqrt(sum(counts[pid]) * spread) if spread else 0.0
        p_values[pid] = math.erfc(abs(z) / math.sqrt(2))
        assert found[pid]["z"] == pytest.approx(z, abs=2e-6) and found[pid]["p_value"] == pytest.approx(p_values[pid], rel=1e-9)
    ranked = sorted(p_values, key=p_values.get)
    for at, pid in enumerate(ranked):
        q = min(len(ranked) * p_values[other] / (rank + 1) for rank, other in enumerate(ranked) if rank >= at)
        assert found[pid]["q_value"] == pytest.approx(q, rel=1e-9)
    assert found[1]["q_value"] == found[60]["q_value"]
    assert trend_significance(report.limit(0), segments).count() == 0


def borough_of_first(pid):
    return pid % 3 + 1


def test_update_impact_keeps_every_violation(spark, data_root):
    from curbtally.plans import jobs

    folder = str(data_root / "odd")
    rows = jobs.centerline_update_impact(spark, folder).collect()
    clean = jobs.clean_violations(spark, folder)
    assert sum(row["n"] for row in rows) == clean.count()
    old = Counter()
    for row in rows:
        old[row["old_id"], row["year"]] += row["n"]
    by_old = jobs.assign_segment_ids(spark, folder).groupBy("physical_id", "year").count().collect()
    assert dict(old) == {(row[0], row[1]): row[2] for row in by_old}
    assert {"same", "moved", "lost", "gained", "unmatched"} >= {row["change"] for row in rows}
    segments = jobs.clean_segments(spark, folder)
    equal = centerline_update_impact(clean, segments, segments)
    assert {row[0] for row in equal.select("change").distinct().collect()} == {"same", "unmatched"}


def test_update_impact_names_every_change(spark):
    old = segments_df(spark, [seg("5", 1, "A ST", "1"), seg("6", 2, "B ST", "1"), seg("7", 3, "C ST", "1")])
    new = segments_df(spark, [seg("5", 1, "A ST", "1"), seg("8", 2, "B ST", "1"), seg("9", 3, "D ST", "1")])
    clean = clean_violations(violations_df(spark, [vio("1/1/2016", "NY", "12", f"{street} st") for street in "ABCDEA"]))
    found = {tuple(row) for row in centerline_update_impact(clean, clean_segments(old), clean_segments(new)).collect()}
    assert found == {(5, 5, 2016, "same", 2), (6, 8, 2016, "moved", 1), (7, None, 2016, "lost", 1), (None, 9, 2016, "gained", 1), (None, None, 2016, "unmatched", 1)}


def test_nearest_ranges_at_the_extremes(spark):
    top = "9223372036854775807"
    rows = [
        seg("3", 1, "A ST", "1", r_low="10", r_high="20"), seg("2", 2, "A ST", "1", r_low="30", r_high="40"), seg("1", 3, "A ST", "1", r_low="12", r_high="20"),
        seg("4", 4, "B ST", "1", r_low="0", r_high="0"), seg("5", 5, "C ST", "1", r_low="50", r_high=top), seg("6", 6, "D ST", "1", r_low="90000", r_high="90010"),
    ]
    asked = {("a st", 2): (3, 8), ("a st", 24): (1, 4), ("a st", 26): (2, 4), ("a st", 9_000_000): (2, 8_999_960), ("b st", 8): (None, None), ("c st", 8): (5, 42), ("d st", 10): (6, 89_990)}
    asked["a st", 25] = None  # fits the left side
    violations = violations_df(spark, [vio("1/1/2016", "NY", str(number), street.upper()) for street, number in asked] + [vio("1/1/2016", "NY", "8", "E ST")])
    found = nearest_range_suggestions(clean_violations(violations), clean_segments(segments_df(spark, rows))).collect()
    assert {(row["street"], row["house_no"]): (row["nearest_id"], row["distance"]) for row in found} == {key: value for key, value in asked.items() if value}
    assert nearest_range_suggestions(clean_violations(violations), clean_segments(segments_df(spark, []))).where(F.lit(True)).count() == 0
