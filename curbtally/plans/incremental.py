"""Keeping the report current as violation files arrive.

State lives in a folder: each run writes one table holding the names of the
files it took and its counts per (physical_id, year). The table is written
by a single Spark job, and a run counts only once its ``_COMMITTED`` marker
exists, which is created after that job has ended. A run stopped midway leaves nothing that
is read, and the next run takes its files again. The report is rewritten
from the sum of all committed runs.

Compaction writes a snapshot run: the summed counts and all file names so
far, again as one committed job. Readers start from the latest committed
snapshot and add only the runs after it, so reading stays bounded however
many runs there were. Earlier runs are left in place and simply not read.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curbtally.operators.segments import clean_segments
from curbtally.operators.trends import complete_report, per_segment_counts, segment_year_rows
from curbtally.operators.violations import clean_violations
from curbtally.sources.sinks import commit_table, committed_tables, read_report_csv, write_report_csv

RUN_SCHEMA = T.StructType([
    T.StructField("kind", T.StringType(), False),
    T.StructField("src_file", T.StringType(), True),
    T.StructField("physical_id", T.LongType(), True),
    T.StructField("year", T.IntegerType(), True),
    T.StructField("n", T.LongType(), True),
])


def committed_runs(spark: SparkSession, state_dir: str) -> list[str]:
    """Paths of the run tables whose write job completed."""
    return committed_tables(spark, f"{state_dir}/runs")


SNAPSHOT_SUFFIX = "-snapshot"
#: Up to so many new files are named one by one in the scan's filter.
MOST_NAMED = 500


def live_runs(spark: SparkSession, state_dir: str) -> list[str]:
    """Committed runs that are read: the latest snapshot and every run after it."""
    paths = committed_runs(spark, state_dir)
    snapshots = [i for i, p in enumerate(paths) if p.endswith(SNAPSHOT_SUFFIX)]
    return paths[snapshots[-1]:] if snapshots else paths


def _new_run_path(spark: SparkSession, state_dir: str, suffix: str = "") -> str:
    """A run folder whose id sorts after every committed run.

    Ids start with a millisecond count that is the clock or one past the
    latest committed run, whichever is larger, so their order is the order
    of the runs even within one millisecond.
    """
    latest = [int(p.rsplit("run=", 1)[1][:15]) for p in committed_runs(spark, state_dir)]
    stamp = max([int(time.time() * 1000)] + [t + 1 for t in latest])
    return f"{state_dir}/runs/run={stamp:015d}-{uuid.uuid4().hex[:8]}{suffix}"


def stored_runs(spark: SparkSession, state_dir: str) -> DataFrame:
    paths = live_runs(spark, state_dir)
    if not paths:
        return spark.createDataFrame([], RUN_SCHEMA)
    return spark.read.schema(RUN_SCHEMA).parquet(*paths)


def processed_files(spark: SparkSession, state_dir: str) -> DataFrame:
    return stored_runs(spark, state_dir).where(F.col("kind") == "file").select("src_file").distinct()


def stored_counts(spark: SparkSession, state_dir: str) -> DataFrame:
    """Counts per (physical_id, year) over all committed runs."""
    counts = stored_runs(spark, state_dir).where(F.col("kind") == "count")
    return counts.groupBy("physical_id", "year").agg(F.sum("n").alias("n"))


def rows_of_new_files(violations: DataFrame, taken: DataFrame, listed: DataFrame | None = None) -> DataFrame | None:
    """Records of the files not among those taken before, or None if there are none.

    ``listed`` names the files that are there (``src_file``). Without it, the
    names are read from the table's own column. A few new names are pushed
    down to the scan one by one, more as their range, so a table partitioned
    by ``src_file`` opens no file that was taken before.
    """
    names = violations.select("src_file").distinct() if listed is None else listed.where("src_file is not null")
    names = names.join(taken, "src_file", "left_anti")
    few = [row["src_file"] for row in names.limit(MOST_NAMED + 1).collect()]
    if not few:
        return None
    if len(few) <= MOST_NAMED:
        return violations.where(F.col("src_file").isin(few))
    low, high = names.agg(F.min("src_file"), F.max("src_file")).first()
    return violations.where(F.col("src_file").between(low, high)).join(names, "src_file", "left_semi")


def stage_new_files(spark: SparkSession, segments: DataFrame, violations: DataFrame,
                    state_dir: str, listed: DataFrame | None = None) -> str | None:
    """Write the counts of new files as a run that isn't committed yet: its path, or None."""
    new = rows_of_new_files(violations, processed_files(spark, state_dir), listed)
    if new is None:
        return None
    segs = clean_segments(segments)
    delta = segment_year_rows(clean_violations(new, keep=()), segs)
    files = new.select("src_file").distinct()
    run = files.select(F.lit("file").alias("kind"), "src_file", *[
        F.lit(None).cast(f.dataType).alias(f.name) for f in RUN_SCHEMA.fields[2:]
    ]).unionByName(delta.select(
        F.lit("count").alias("kind"), F.lit(None).cast("string").alias("src_file"), "physical_id", "year", "n"
    ))
    path = _new_run_path(spark, state_dir)
    run.write.mode("errorifexists").parquet(path)
    return path


def take_new_files(spark: SparkSession, segments: DataFrame, violations: DataFrame,
                   state_dir: str, listed: DataFrame | None = None) -> bool:
    """Count the files not taken before and store them as one run; False if none."""
    path = stage_new_files(spark, segments, violations, state_dir, listed)
    if path is None:
        return False
    commit_table(spark, path)
    return True


def compact(spark: SparkSession, state_dir: str) -> bool:
    """Write a snapshot of all live runs; False if there is nothing to compact."""
    if len(live_runs(spark, state_dir)) < 2:
        return False
    files = processed_files(spark, state_dir).select(
        F.lit("file").alias("kind"), "src_file",
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in RUN_SCHEMA.fields[2:]],
    )
    counts = stored_counts(spark, state_dir).select(
        F.lit("count").alias("kind"), F.lit(None).cast("string").alias("src_file"), "physical_id", "year", "n"
    )
    path = _new_run_path(spark, state_dir, SNAPSHOT_SUFFIX)
    files.unionByName(counts).write.mode("errorifexists").parquet(path)
    commit_table(spark, path)
    return True


def incremental_trend_report(spark: SparkSession, segments: DataFrame, violations: DataFrame,
                             state_dir: str, report_path: str, compact_after: int | None = 20,
                             listed: DataFrame | None = None) -> DataFrame:
    """One run: take new files, then rewrite the report from the stored counts.

    ``listed`` names the files that are there, so that none has to be opened to find the new ones.
    When more than ``compact_after`` runs are live, a snapshot is written first.
    """
    take_new_files(spark, segments, violations, state_dir, listed)
    if compact_after is not None and len(live_runs(spark, state_dir)) > compact_after:
        compact(spark, state_dir)
    segs = clean_segments(segments)
    report = complete_report(segs, per_segment_counts(stored_counts(spark, state_dir)))
    write_report_csv(report, report_path, mode="overwrite")
    return read_report_csv(spark, report_path)
