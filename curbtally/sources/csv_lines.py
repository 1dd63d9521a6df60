"""CSV lines to fields: splitting, width checks and projection by position.

The line tables have columns ``src_file``, ``line_no`` and ``line``. Only the
used fields are unquoted, so the per-field work stays small even for wide
violation lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbtally.functions.csv import csv_field, csv_fields, raw_csv_fields
from curbtally.schemas import (
    MIN_SEGMENT_FIELDS,
    MIN_VIOLATION_FIELDS,
    SEGMENT_FIELD_POSITIONS,
    SEGMENT_HEADER_NAMES,
    VIOLATION_COLUMNS,
    VIOLATION_FIELD_POSITIONS,
)
from curbtally.sources.text import drop_header_lines


def parse_csv_lines(lines: DataFrame) -> DataFrame:
    """Each line split into its field values: ``src_file, line_no, n_fields, fields``."""
    parsed = lines.select("src_file", "line_no", csv_fields("line").alias("fields"))
    return parsed.select(
        "src_file", "line_no", F.size("fields").cast("int").alias("n_fields"), "fields"
    )


def field_count(line) -> F.Column:
    return F.size(raw_csv_fields(line)).cast("int")


def filter_row_width(lines: DataFrame, min_fields: int = MIN_VIOLATION_FIELDS) -> DataFrame:
    """Lines with at least ``min_fields`` fields: ``src_file, line_no, n_fields``."""
    counted = lines.select("src_file", "line_no", field_count("line").alias("n_fields"))
    return counted.where(F.col("n_fields") >= min_fields)


def split_once(lines: DataFrame, *keep: str) -> DataFrame:
    """Lines with their raw field array ``raw``, split exactly once per line.

    The split sits in a generator, which the optimizer does not inline into
    later filters; otherwise every filter on a field would split the line
    again.
    """
    return lines.select(*keep, F.inline(F.array(F.struct(raw_csv_fields("line").alias("raw")))))


def _rows_by_position(lines: DataFrame, positions: dict[str, int], min_fields: int,
                      header: str | None) -> DataFrame:
    body = drop_header_lines(lines, header)
    keep = [c for c in ("src_file", "line_no") if c in lines.columns]
    raw = split_once(body, *keep)
    wide = raw.where(F.size("raw") >= min_fields)
    # The fields, too, are produced by a generator, so that later parsing of
    # a field reads it instead of unquoting it again.
    fields = F.struct(*[csv_field(F.col("raw"), pos).alias(name) for name, pos in positions.items()])
    return wide.select(*keep, F.inline(F.array(fields)))


def segment_rows_from_lines(lines: DataFrame, header: str | None = None) -> DataFrame:
    """Segment file lines as rows of the eight used fields, in file order.

    Header lines and lines with fewer than 30 fields are dropped; empty
    fields are ''.
    """
    return _rows_by_position(lines, SEGMENT_FIELD_POSITIONS, MIN_SEGMENT_FIELDS, header)


def violation_rows_from_lines(lines: DataFrame, header: str | None = None,
                              fields=tuple(VIOLATION_FIELD_POSITIONS)) -> DataFrame:
    """Violation file lines as rows of the four used fields, or of those named.

    Header lines and lines with fewer than 25 fields are dropped. Fields
    missing at the end of a line are NULL.
    """
    positions = {name: VIOLATION_COLUMNS.index(name) for name in fields}
    return _rows_by_position(lines, positions, MIN_VIOLATION_FIELDS, header)


def ingest_centerline_csv(lines: DataFrame) -> DataFrame:
    return segment_rows_from_lines(lines)


def ingest_violation_csv(lines: DataFrame) -> DataFrame:
    return violation_rows_from_lines(lines)


def named_segment_rows(lines: DataFrame) -> DataFrame:
    """Segment files read with each file's fields named by its own first line.

    Every later non-empty line becomes a row, a repeated header line too.
    Fields missing on a short line are NULL. Columns are ``src_file``,
    ``line_no`` and the used fields under lower-case names.
    """
    names = lines.where(F.col("line_no") == 1).select(
        F.col("src_file").alias("named_file"), csv_fields("line").alias("names")
    )
    raw = split_once(lines.where((F.col("line_no") > 1) & (F.col("line") != F.lit(""))), "src_file", "line_no")
    named = raw.join(names, F.col("src_file").eqNullSafe(F.col("named_file")), "left")
    position = lambda wanted: (F.array_position("names", wanted) - 1).cast("int")
    return named.select(
        "src_file", "line_no",
        *[F.when(position(wanted) >= 0, csv_field(F.col("raw"), position(wanted))).alias(wanted.lower())
          for wanted in SEGMENT_HEADER_NAMES],
    )


def scan_csv_named(lines: DataFrame, src_file: str | None = None) -> DataFrame:
    """Rows of all segment files, or of one, with fields named by the headers.

    As ``named_segment_rows``, without the file's name.
    """
    chosen = lines if src_file is None else lines.where(F.col("src_file") == F.lit(src_file))
    return named_segment_rows(chosen).drop("src_file")
