"""Streaming jobs: restarts from the checkpoint neither lose nor repeat rows."""

from __future__ import annotations

import os
from collections import Counter

from pyspark.sql import functions as F

from curbtally.operators.matching import assign_segment_ids, filter_matched
from curbtally.operators.quality import violation_quarantine
from curbtally.operators.segments import clean_segments
from curbtally.operators.violations import clean_violations
from curbtally.schemas import VIOLATION_COLUMNS
from curbtally.sources.tables import read_line_table, read_segments, read_violations
from curbtally.sources.text import header_line
from curbtally.sources.csv_lines import violation_rows_from_lines
from curbtally.streaming import jobs as streams


def arrive(df, staging, source, tag):
    """Write rows as parquet files and place them in the stream's source folder."""
    df.write.parquet(os.path.join(staging, tag))
    os.makedirs(source, exist_ok=True)
    for part in sorted(os.listdir(os.path.join(staging, tag))):
        if part.endswith(".parquet"):
            os.link(os.path.join(staging, tag, part), os.path.join(source, f"{tag}_{part}"))


def test_segment_year_counts_survive_restart(spark, data_root, scratch_dir):
    folder = str(data_root / "sf0.01")
    segments, violations = read_segments(spark, folder), read_violations(spark, folder)
    files = sorted(r[0] for r in violations.select("src_file").distinct().collect())
    staging, source = os.path.join(scratch_dir, "staging"), os.path.join(scratch_dir, "incoming")
    state = os.path.join(scratch_dir, "state")
    arrive(violations.where(F.col("src_file").isin(*files[:10])), staging, source, "a")
    # First run sees the first files only, then stops.
    streams.run_segment_year_counts(spark, source, segments, state, max_files_per_trigger=1)
    assert streams.segment_year_counts_result(spark, state).count() > 0
    # More files arrive; the restart continues from the checkpoint.
    arrive(violations.where(F.col("src_file").isin(*files[10:20])), staging, source, "b")
    arrive(violations.where(F.col("src_file").isin(*files[20:])), staging, source, "c")
    streams.run_segment_year_counts(spark, source, segments, state, max_files_per_trigger=1, snapshot_every=2)
    assert os.listdir(os.path.join(state, "snapshots"))
    got = {(r["physical_id"], r["year"]): r["n"]
           for r in streams.segment_year_counts_result(spark, state).collect()}
    matched = filter_matched(assign_segment_ids(clean_violations(violations), clean_segments(segments)))
    expected = {(r["physical_id"], r["year"]): r["count"]
                for r in matched.groupBy("physical_id", "year").count().collect()}
    assert got == expected


def test_quarantine_stream_equals_batch(spark, data_root, scratch_dir):
    folder = str(data_root / "odd")
    segments, violations = read_segments(spark, folder), read_violations(spark, folder)
    state = os.path.join(scratch_dir, "state")
    streams.run_violation_quarantine(spark, streams.stream_path(folder, "parking_violations"), segments, state)
    streams.run_violation_quarantine(spark, streams.stream_path(folder, "parking_violations"), segments, state)
    got = Counter(tuple(r) for r in streams.quarantine_result(spark, state).collect())
    want = Counter(tuple(r) for r in violation_quarantine(violations, clean_segments(segments)).collect())
    assert got == want


def test_csv_line_stream_equals_batch(spark, data_root, scratch_dir):
    folder = str(data_root / "sf0.01")
    lines = read_line_table(spark, folder, "violation_csv_lines")
    header = header_line(lines)
    state = os.path.join(scratch_dir, "state")
    streams.run_csv_line_ingest(spark, streams.stream_path(folder, "violation_csv_lines"), header, state)
    rows = spark.read.parquet(os.path.join(state, "rows"))
    short = spark.read.parquet(os.path.join(state, "short_lines"))
    expected = violation_rows_from_lines(lines, header=header, fields=VIOLATION_COLUMNS)
    assert Counter(tuple(r) for r in rows.collect()) == Counter(tuple(r) for r in expected.collect())
    assert rows.count() + short.count() == lines.where(F.col("line") != header).count()


def test_csv_line_stream_restarts_without_loss_or_repeats(spark, data_root, scratch_dir):
    folder = str(data_root / "odd")
    lines = read_line_table(spark, folder, "violation_csv_lines")
    header = header_line(lines)
    staging, source = os.path.join(scratch_dir, "staging"), os.path.join(scratch_dir, "incoming")
    state = os.path.join(scratch_dir, "state")
    arrive(lines.where(F.col("line_no") % 2 == 0), staging, source, "a")
    streams.run_csv_line_ingest(spark, source, header, state, max_files_per_trigger=1)
    arrive(lines.where(F.col("line_no") % 2 == 1), staging, source, "b")
    streams.run_csv_line_ingest(spark, source, header, state, max_files_per_trigger=1)
    rows = spark.read.parquet(os.path.join(state, "rows"))
    short = spark.read.parquet(os.path.join(state, "short_lines"))
    expected = violation_rows_from_lines(lines, header=header, fields=VIOLATION_COLUMNS)
    assert Counter(tuple(r) for r in rows.collect()) == Counter(tuple(r) for r in expected.collect())
    assert rows.count() + short.count() == lines.where(F.col("line") != header).count()
