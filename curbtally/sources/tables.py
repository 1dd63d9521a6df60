"""Parquet tables of raw inputs, read with declared all-text schemas.

A data folder holds one table per input: ``street_centerline`` (segment file
rows), ``parking_violations`` (violation records), ``centerline_csv_lines``
and ``violation_csv_lines`` (raw file text, one row per line) and
``segment_issue_dates`` (violations already assigned to a segment).
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from curbtally.schemas import (
    LINE_TABLE_SCHEMA,
    SEGMENT_DATE_SCHEMA,
    SEGMENT_TABLE_SCHEMA,
    VIOLATION_TABLE_SCHEMA,
)
from curbtally.sources.sinks import subfolders


#: The folder of rows without a value in the partition column.
NO_NAME = "__HIVE_DEFAULT_PARTITION__"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_segments(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(SEGMENT_TABLE_SCHEMA).parquet(table_path(folder, "street_centerline"))


def read_violations(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(VIOLATION_TABLE_SCHEMA).parquet(table_path(folder, "parking_violations"))


def list_violation_files(spark: SparkSession, folder: str) -> DataFrame | None:
    """``src_file`` of every file in a violation table partitioned by it, from folder names alone; None for other tables."""
    names = [path.rsplit("/", 1)[1] for path in subfolders(spark, table_path(folder, "parking_violations"))]
    found = [(unquote(name.removeprefix("src_file=")),) for name in names if name.startswith("src_file=") and name != f"src_file={NO_NAME}"]
    return spark.createDataFrame(found, "src_file string") if found else None


def read_segment_dates(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(SEGMENT_DATE_SCHEMA).parquet(table_path(folder, "segment_issue_dates"))


def read_line_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``centerline_csv_lines`` or ``violation_csv_lines``: files as lines."""
    return spark.read.schema(LINE_TABLE_SCHEMA).parquet(table_path(folder, name))
