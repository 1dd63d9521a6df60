"""Streaming counts, quarantine and CSV ingest.

* Segment-year counts: each record looks up its segment in the resolved
  ranges of the fixed segment table (a stream-static broadcast join), and
  counted records are aggregated per (physical_id, year) in Spark's state
  store, in update mode. Every batch writes its updated counts to a folder
  of its own batch id; the current count of a key is the one from its latest
  batch. After a number of batches the current counts are written as a
  snapshot, so reading them never goes back further than that. A late record simply raises its own year's count. The state holds
  one row per segment and year, bounded by the city.
* Quarantine: the same per-row tests as the batch quarantine, stateless,
  into a file sink.
* CSV ingest: stateless parsing into two file sinks, the rows and the
  quarantined short lines, each with its own checkpoint.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbtally.functions.csv import raw_csv_fields
from curbtally.operators.matching import lookup_segment, segment_ranges
from curbtally.operators.quality import violation_quarantine
from curbtally.operators.segments import clean_segments
from curbtally.operators.violations import clean_violations
from curbtally.schemas import LINE_TABLE_SCHEMA, MIN_VIOLATION_FIELDS, VIOLATION_TABLE_SCHEMA, VIOLATION_COLUMNS
from curbtally.sources.csv_lines import violation_rows_from_lines
from curbtally.sources.sinks import commit_table, committed_tables, subfolders

COUNT_SCHEMA = "physical_id bigint, year int, n bigint"


def stream_path(folder: str, name: str) -> str:
    """A glob that matches exactly one table file, usable as a stream source."""
    return f"{folder.rstrip('/')}/{{{name}}}.parquet"


def _run(writer, checkpoint: str, available_now: bool = True):
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def _reader(spark: SparkSession, schema, max_files_per_trigger: int | None):
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader


def run_segment_year_counts(spark: SparkSession, source: str, segments: DataFrame, state_dir: str,
                            max_files_per_trigger: int | None = None, available_now: bool = True,
                            snapshot_every: int = 50):
    """Stream violation records from ``source`` and keep counts per segment and year."""
    records = _reader(spark, VIOLATION_TABLE_SCHEMA, max_files_per_trigger).parquet(source)
    counted = lookup_segment(clean_violations(records, keep=()), segment_ranges(clean_segments(segments)))
    counts = counted.where(F.col("physical_id") > 0).groupBy("physical_id", "year").agg(
        F.count(F.lit(1)).alias("n")
    )

    def store(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{state_dir}/updates/batch_id={batch_id}")
        if (batch_id + 1) % snapshot_every == 0:
            write_snapshot(spark, state_dir, batch_id)

    writer = counts.writeStream.outputMode("update").foreachBatch(store)
    return _run(writer, f"{state_dir}/checkpoint", available_now)


def _numbered(spark: SparkSession, folder: str, complete: bool = False) -> list[tuple[int, str]]:
    """Batch ids and paths of the ``batch_id=N`` folders, ascending; optionally only committed ones."""
    paths = committed_tables(spark, folder) if complete else subfolders(spark, folder)
    return sorted((int(path.rsplit("batch_id=", 1)[1].split("-")[0]), path) for path in paths)


def segment_year_counts_result(spark: SparkSession, state_dir: str) -> DataFrame:
    """Current counts per (physical_id, year): each key's count from its latest batch."""
    last, base = (_numbered(spark, f"{state_dir}/snapshots", complete=True) or [(-1, None)])[-1]
    paths = [path for batch_id, path in _numbered(spark, f"{state_dir}/updates") if batch_id > last]
    tables = [spark.read.schema(COUNT_SCHEMA).parquet(base).withColumn("batch_id", F.lit(last))] if base else []
    if paths:
        updates = spark.read.schema(COUNT_SCHEMA + ", batch_id int").option("basePath", f"{state_dir}/updates")
        tables.append(updates.parquet(*paths))
    if not tables:
        return spark.createDataFrame([], COUNT_SCHEMA)
    rows = tables[0] if len(tables) == 1 else tables[0].unionByName(tables[1])
    return rows.groupBy("physical_id", "year").agg(F.max_by("n", "batch_id").alias("n"))


def write_snapshot(spark: SparkSession, state_dir: str, batch_id: int) -> None:
    """Store the counts up to a batch as one table. A repeated batch writes a new one beside it."""
    path = f"{state_dir}/snapshots/batch_id={batch_id}-{uuid.uuid4().hex[:8]}"
    segment_year_counts_result(spark, state_dir).write.parquet(path)
    commit_table(spark, path)


def run_violation_quarantine(spark: SparkSession, source: str, segments: DataFrame, state_dir: str,
                             max_files_per_trigger: int | None = None, available_now: bool = True):
    """Stream violation records and divert every uncountable one with its reason."""
    records = _reader(spark, VIOLATION_TABLE_SCHEMA, max_files_per_trigger).parquet(source)
    rejected = violation_quarantine(records, clean_segments(segments))
    writer = rejected.writeStream.format("parquet").option("path", f"{state_dir}/quarantine")
    return _run(writer, f"{state_dir}/checkpoint", available_now)


def quarantine_result(spark: SparkSession, state_dir: str) -> DataFrame:
    return spark.read.parquet(f"{state_dir}/quarantine")


def run_csv_line_ingest(spark: SparkSession, source: str, header: str, state_dir: str,
                        max_files_per_trigger: int | None = None, available_now: bool = True):
    """Stream raw violation CSV lines into named rows and a quarantine of short lines.

    ``header`` is the files' header line; lines equal to it are dropped.
    """
    lines = _reader(spark, LINE_TABLE_SCHEMA, max_files_per_trigger).parquet(source)
    rows = violation_rows_from_lines(lines, header=header, fields=VIOLATION_COLUMNS)
    short = lines.where(F.col("line") != F.lit(header)).where(
        F.size(raw_csv_fields("line")) < MIN_VIOLATION_FIELDS
    )
    return [
        _run(rows.writeStream.format("parquet").option("path", f"{state_dir}/rows"),
             f"{state_dir}/checkpoint_rows", available_now),
        _run(short.writeStream.format("parquet").option("path", f"{state_dir}/short_lines"),
             f"{state_dir}/checkpoint_short", available_now),
    ]
