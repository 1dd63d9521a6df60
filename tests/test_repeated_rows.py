"""Repeated summons numbers: how rows are compared and what is shuffled."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from curbtally.operators.violations import repeated_violation_rows
from curbtally.schemas import VIOLATION_COLUMNS


def made_up_violations(spark, rows):
    """Invented records with a summons number, a plate and a file; other fields are null."""
    df = spark.createDataFrame(rows, "summons_number string, plate_id string, src_file string")
    others = [F.lit(None).cast("string").alias(c) for c in VIOLATION_COLUMNS if c not in df.columns]
    return df.select("*", *others).select(*VIOLATION_COLUMNS, "src_file")


def test_null_and_empty_fields_differ_and_null_numbers_form_a_group(spark):
    violations = made_up_violations(spark, [
        ("1", None, "a"), ("1", "", "a"), ("1", "", "a"), ("2", "X", "a"), ("2", "X", "b"), ("3", "Y", "a"),
        (None, "Z", "a"), (None, "Z", "a"),
    ])
    got = {tuple(row) for row in repeated_violation_rows(violations).collect()}
    assert got == {("1", 3, 2, 1), ("2", 2, 2, 2), (None, 2, 1, 1)}
    assert {tuple(row) for row in repeated_violation_rows(violations, few=0).collect()} == got


def test_no_shuffle_carries_the_wide_columns(spark, data_root):
    violations = spark.read.parquet(str(data_root / "sf0.001" / "parking_violations.parquet"))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        formatted = repeated_violation_rows(violations, few=0)._jdf.queryExecution().explainString(
            spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    shuffled = re.findall(r"\) Exchange\nInput \[([0-9]+)\]", formatted)
    assert "SortMergeJoin" in formatted and shuffled
    assert max(map(int, shuffled)) <= 4
