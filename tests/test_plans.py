"""Physical plans: no Python in the data path, no nested-loop joins, pruned scans."""

from __future__ import annotations

import re

from curbtally.plans import jobs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def optimized_text(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_report_plan(spark, data_root):
    folder = str(data_root / "sf0.01")
    report = jobs.report_rows(spark, folder)
    report.collect()
    text = plan_text(report)
    for banned in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert banned not in text
    physical = report._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in physical or "BroadcastQueryStage" in physical


def test_violation_scan_reads_only_used_columns(spark, data_root):
    folder = str(data_root / "sf0.01")
    report = jobs.report_rows(spark, folder)
    formatted = report._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    schemas = [line for line in formatted.splitlines() if line.startswith("ReadSchema:")]
    violation_schema = [s for s in schemas if "issue_date" in s]
    assert violation_schema
    for schema in violation_schema:
        for column in ("plate_id", "vehicle_make", "summons_number", "src_file"):
            assert column not in schema


def ancestors(lines, index):
    """Operator names from a tree line up to the root, nearest first."""
    def depth(line):
        return len(line) - len(line.lstrip(" :+-"))
    names, level = [], depth(lines[index])
    for line in reversed(lines[:index]):
        if depth(line) < level:
            names.append(re.search(r"[A-Z][A-Za-z]+", line).group(0))
            level = depth(line)
    return names


def test_violations_are_combined_before_the_first_shuffle(spark, data_root):
    folder = str(data_root / "sf0.01")
    report = jobs.report_rows(spark, folder)
    report.collect()
    lines = plan_text(report).splitlines()
    scans = [i for i, line in enumerate(lines) if "Scan parquet" in line and "parking_violations" in line]
    assert scans
    for i in scans:
        path = ancestors(lines, i)
        first_exchange = next(k for k, name in enumerate(path) if name in ("Exchange", "ShuffleQueryStage"))
        assert "HashAggregate" in path[:first_exchange]


def test_assignment_is_map_only(spark, data_root):
    folder = str(data_root / "sf0.01")
    assigned = jobs.assign_segment_ids(spark, folder)
    assigned.collect()
    lines = plan_text(assigned).splitlines()
    scans = [i for i, line in enumerate(lines) if "Scan parquet" in line and "parking_violations" in line]
    assert scans
    for i in scans:
        path = ancestors(lines, i)
        assert "Exchange" not in path and "ShuffleQueryStage" not in path
        assert "BroadcastHashJoin" in path
