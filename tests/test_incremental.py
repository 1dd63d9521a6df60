"""The incremental report: files counted once, across runs and interruptions."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import functions as F

from curbtally.plans import incremental
from curbtally.plans.report import violation_trend_report
from curbtally.sources.tables import list_violation_files, read_segments, read_violations


def as_dict(df):
    return {r["physical_id"]: tuple(r[1:]) for r in df.collect()}


def test_runs_in_batches_equal_one_full_report(spark, data_root, scratch_dir):
    folder = str(data_root / "sf0.01")
    segments, violations = read_segments(spark, folder), read_violations(spark, folder)
    files = sorted(r[0] for r in violations.select("src_file").distinct().collect())
    state, report_path = os.path.join(scratch_dir, "state"), os.path.join(scratch_dir, "report")
    seen = []
    for batch in (files[1::3], files[0::3], files[2::3]):
        seen += batch
        arrived = violations.where(F.col("src_file").isin(*seen))
        out = incremental.incremental_trend_report(spark, segments, arrived, state, report_path)
        assert as_dict(out) == as_dict(violation_trend_report(segments, arrived))
    # A run with nothing new changes nothing.
    again = incremental.incremental_trend_report(spark, segments, violations, state, report_path)
    assert as_dict(again) == as_dict(violation_trend_report(segments, violations))


def test_interrupted_run_is_not_counted(spark, data_root, scratch_dir):
    folder = str(data_root / "sf0.001")
    segments, violations = read_segments(spark, folder), read_violations(spark, folder)
    state, report_path = os.path.join(scratch_dir, "state"), os.path.join(scratch_dir, "report")
    # Data files land, but the run never commits.
    assert incremental.stage_new_files(spark, segments, violations, state)
    assert incremental.committed_runs(spark, state) == []
    out = incremental.incremental_trend_report(spark, segments, violations, state, report_path)
    assert as_dict(out) == as_dict(violation_trend_report(segments, violations))
    assert len(incremental.committed_runs(spark, state)) == 1


def test_compaction_keeps_the_report(spark, data_root, scratch_dir):
    folder = str(data_root / "sf0.001")
    segments, violations = read_segments(spark, folder), read_violations(spark, folder)
    files = sorted(r[0] for r in violations.select("src_file").distinct().collect())
    state, report_path = os.path.join(scratch_dir, "state"), os.path.join(scratch_dir, "report")
    seen = []
    for i in range(0, len(files), 8):
        seen += files[i:i + 8]
        arrived = violations.where(F.col("src_file").isin(*seen))
        out = incremental.incremental_trend_report(spark, segments, arrived, state, report_path, compact_after=2)
        assert as_dict(out) == as_dict(violation_trend_report(segments, arrived))
        assert len(incremental.live_runs(spark, state)) <= 3
    assert any(p.endswith(incremental.SNAPSHOT_SUFFIX) for p in incremental.committed_runs(spark, state))
    assert sorted(r[0] for r in incremental.processed_files(spark, state).collect()) == files


def test_runs_count_without_success_markers(spark, data_root, scratch_dir):
    folder = str(data_root / "sf0.001")
    segments, violations = read_segments(spark, folder), read_violations(spark, folder)
    state, report_path = os.path.join(scratch_dir, "state"), os.path.join(scratch_dir, "report")
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    try:
        out = incremental.incremental_trend_report(spark, segments, violations, state, report_path)
        assert as_dict(out) == as_dict(violation_trend_report(segments, violations))
    finally:
        conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")


def test_a_run_opens_only_new_files(spark, data_root, scratch_dir):
    source = str(data_root / "sf0.001")
    segments, everything = read_segments(spark, source), read_violations(spark, source)
    files = sorted(r[0] for r in everything.select("src_file").distinct().collect())
    odd = F.when(F.col("src_file") == files[0], "a=b %1.csv").otherwise(F.col("src_file"))
    everything = everything.withColumn("src_file", odd)
    table = Path(scratch_dir, "tables", "parking_violations.parquet")
    folder, state, report_path = str(table.parent), os.path.join(scratch_dir, "state"), os.path.join(scratch_dir, "report")
    late = F.col("src_file") == files[-1]
    run = lambda: incremental.incremental_trend_report(
        spark, segments, read_violations(spark, folder), state, report_path, listed=list_violation_files(spark, folder))
    everything.where(~late).write.partitionBy("src_file").parquet(str(table))
    assert as_dict(run()) == as_dict(violation_trend_report(segments, everything.where(~late)))
    # Made-up damage: reading any of the files taken before would now fail.
    for part in table.rglob("*.parquet"):
        part.write_bytes(b"unreadable")
    for check in table.rglob(".*.crc"):
        check.write_bytes(b"")
    everything.where(late).write.mode("append").partitionBy("src_file").parquet(str(table))
    for _ in range(2):
        assert as_dict(run()) == as_dict(violation_trend_report(segments, everything))


def test_many_new_files_are_taken_by_their_range(spark, data_root, monkeypatch):
    violations = read_violations(spark, str(data_root / "sf0.001"))
    taken = violations.select("src_file").distinct().orderBy("src_file").limit(3)
    named = incremental.rows_of_new_files(violations, taken).count()
    monkeypatch.setattr(incremental, "MOST_NAMED", 2)
    assert incremental.rows_of_new_files(violations, taken).count() == named > 0
