"""The segment report: yearly violation counts per street segment and their trend.

From raw tables to report rows:

    segments   -> numeric ids -> first row per id -> bounds, borough, keys
               -> disjoint house-number intervals with their winning id (broadcast)
    violations -> date, borough -> house number, street key -> lookup of the interval
               -> yearly counts per segment + slope -> every segment id, zeros where none
               -> sorted by id -> headerless CSV

The violation rows are never shuffled: the lookup is map-side, and the
first shuffle carries per-task partial counts keyed by segment id. Building
the plan already runs the small jobs that resolve the intervals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbtally.operators.matching import lookup_segment, raw_row_segments, segment_ranges
from curbtally.operators.segments import clean_segments, distinct_segment_ids
from curbtally.operators.trends import complete_report, counted_violations, per_segment_counts, segment_counts
from curbtally.operators.violations import clean_violations
from curbtally.session import shared_dir
from curbtally.sources.csv_lines import named_segment_rows, segment_rows_from_lines, violation_rows_from_lines
from curbtally.sources.sinks import read_report_csv, write_report_csv

FILE_ORDER = ("src_file", "line_no")


def violation_trend_report(segments: DataFrame, violations: DataFrame,
                           order_cols=("src_line",), ranges: DataFrame | None = None) -> DataFrame:
    """Report rows from raw segment rows and raw violation records.

    ``order_cols`` give the file order that picks each id's first row.
    ``ranges`` are resolved ranges of the same segments (``segment_ranges``
    of their clean rows), for callers that build several reports over them.
    """
    segs = clean_segments(segments, order_cols)
    clean = clean_violations(violations, keep=())
    return complete_report(segs, segment_counts(counted_violations(clean, segs, ranges)))


def reports_before_and_after(segments: DataFrame, violations: DataFrame, earlier: Column,
                             order_cols=("src_line",)) -> tuple[DataFrame, DataFrame]:
    """The report over the rows for which ``earlier`` holds, and the one over all rows.

    ``earlier`` may use the column ``src_file``. One pass over the violations
    counts both; its result has one row per segment and year.
    """
    segs = clean_segments(segments, order_cols)
    counted = counted_violations(clean_violations(violations, keep=("src_file",)), segs)
    counts = counted.groupBy("physical_id", "year").agg(
        F.count(F.lit(1)).alias("after"), F.count_if(F.coalesce(earlier, F.lit(False))).alias("before")
    )
    shared_dir(counts.sparkSession)
    counts = counts.checkpoint(eager=True)
    before, after = (
        complete_report(segs, per_segment_counts(counts.select("physical_id", "year", F.col(n).alias("n"))))
        for n in ("before", "after")
    )
    return before, after


def report_from_csv_lines(segment_lines: DataFrame, violation_lines: DataFrame,
                          segment_header: str | None = None,
                          violation_header: str | None = None) -> DataFrame:
    """The same report from the raw text of the segment and violation files.

    Segment lines carry ``(src_file, line_no)``, which gives the file order;
    violation lines need only ``line``. Headers are found from the lines
    unless given.
    """
    segments = segment_rows_from_lines(segment_lines, segment_header)
    violations = violation_rows_from_lines(violation_lines, violation_header)
    return violation_trend_report(segments, violations, order_cols=FILE_ORDER)


def violation_trend_report_v1(segments: DataFrame, violations: DataFrame) -> DataFrame:
    """The oldest rule: every raw row may match, strict house numbers, first row wins.

    Report ids are all numeric segment ids.
    """
    strict_clean = clean_violations(violations, keep=(), strict=True)
    ranges = segment_ranges(raw_row_segments(segments), rank="src_line", payload=("physical_id",))
    won = lookup_segment(strict_clean, ranges, rank="src_line", payload=("physical_id",))
    counted = won.where(F.col("physical_id") > 0)
    return complete_report(distinct_segment_ids(segments), segment_counts(counted))


def report_v1_from_csv_lines(segment_lines: DataFrame, violation_lines: DataFrame,
                             violation_header: str | None = None) -> DataFrame:
    """The oldest rule from raw text; segment fields are named by each file's header."""
    segments = named_segment_rows(segment_lines)
    # One number for the order by file and then line; there is one row per file.
    files = segments.select("src_file").distinct().select(
        F.col("src_file").alias("ranked_file"), F.row_number().over(Window.orderBy("src_file")).alias("file_rank")
    )
    place = F.shiftleft(F.col("file_rank").cast("long"), 40) + F.col("line_no")
    ordered = segments.join(files, F.col("src_file").eqNullSafe(F.col("ranked_file"))).withColumn("src_line", place)
    return violation_trend_report_v1(ordered, violation_rows_from_lines(violation_lines, violation_header))


def write_and_read_back(spark: SparkSession, report: DataFrame, output_path: str,
                        mode: str = "overwrite", single_file: bool = False) -> DataFrame:
    """Write the report as headerless CSV and return the folder read back."""
    write_report_csv(report, output_path, mode=mode, single_file=single_file)
    return read_report_csv(spark, output_path)
