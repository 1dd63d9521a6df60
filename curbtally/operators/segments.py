"""Street segments: id checks, one row per id, parsed bounds and join keys.

The segment table is a dimension: it covers a city and stops growing, so
its shuffles are small. Rows are ordered by ``src_line`` (the line in the
segment file); for segments read from raw text, ``(src_file, line_no)``
plays that part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbtally.functions import borough_int, numeric_id, range_bound, street_key
from curbtally.schemas import SEGMENT_USED_FIELDS

BOUND_COLUMNS = (("l_low_hn", "l_low"), ("l_high_hn", "l_high"),
                 ("r_low_hn", "r_low"), ("r_high_hn", "r_high"))


def project_segments(segments: DataFrame) -> DataFrame:
    """``src_line`` and the eight used fields, unchanged."""
    return segments.select("src_line", *SEGMENT_USED_FIELDS)


def filter_numeric_ids(segments: DataFrame) -> DataFrame:
    """Rows whose id is a plain unsigned integer, with its value as ``physical_id``.

    Header rows and ids with spaces, signs or letters are dropped.
    """
    with_id = segments.withColumn("physical_id", numeric_id("physicalid"))
    return with_id.where(F.col("physical_id").isNotNull())


def dedup_segments(segments: DataFrame, order_cols=("src_line",)) -> DataFrame:
    """One raw row per segment id: the first in file order.

    A single hash aggregate keeps the row with the smallest order key; it
    combines map-side, so an id repeated on many rows never gathers in one
    task.
    """
    order_cols = list(order_cols)
    payload = [c for c in ("src_line", *SEGMENT_USED_FIELDS)
               if c in segments.columns and c not in order_cols]
    with_id = filter_numeric_ids(segments)
    first = with_id.groupBy("physical_id").agg(
        F.min(F.struct(*order_cols, *payload)).alias("row")
    )
    return first.select("physical_id", "row.*")


def normalize_join_keys(segments: DataFrame) -> DataFrame:
    """Per numeric-id row: id, integer borough and lower-case street names."""
    rows = filter_numeric_ids(segments)
    return rows.select(
        "src_line",
        "physical_id",
        borough_int("borocode").alias("borocode"),
        street_key("st_label").alias("st_label_key"),
        street_key("full_stree").alias("full_stree_key"),
    )


def parse_segment_row(rows: DataFrame, keep=("src_line",)) -> DataFrame:
    """Bounds, borough and street keys of raw segment rows that carry ``physical_id``."""
    return rows.select(
        "physical_id",
        *keep,
        *[range_bound(raw).alias(name) for raw, name in BOUND_COLUMNS],
        borough_int("borocode").alias("borocode"),
        street_key("st_label").alias("st_label_key"),
        street_key("full_stree").alias("full_stree_key"),
    )


def clean_segments(segments: DataFrame, order_cols=("src_line",)) -> DataFrame:
    """One clean row per segment id, built from its first raw row.

    A NULL borough or invalid bound stays NULL: the segment is still
    reported, it just never matches a violation.
    """
    first = dedup_segments(segments, order_cols)
    return parse_segment_row(first, order_cols)


def distinct_segment_ids(segments: DataFrame) -> DataFrame:
    """Every segment id once, compared as integers."""
    return filter_numeric_ids(segments).select("physical_id").distinct()


def bound_values(segments: DataFrame) -> DataFrame:
    """Each distinct non-null bound text with its parsed value."""
    texts = segments.select(
        F.explode(F.array(*[F.col(raw) for raw, _ in BOUND_COLUMNS])).alias("bound_text")
    ).where(F.col("bound_text").isNotNull()).distinct()
    return texts.select("bound_text", range_bound("bound_text").alias("bound"))


def conflicting_segment_rows(segments: DataFrame) -> DataFrame:
    """Ids with several raw rows: how many rows, how many versions, which one is kept.

    Versions compare the seven used fields as raw text, NULL equal to NULL.
    """
    rows = filter_numeric_ids(segments)
    fields = list(SEGMENT_USED_FIELDS[1:])
    # Grouping treats NULLs as equal, so one row per version survives.
    versions = rows.groupBy("physical_id", *fields).agg(
        F.count(F.lit(1)).alias("n"), F.min("src_line").alias("first_line")
    )
    per_id = versions.groupBy("physical_id").agg(
        F.sum("n").alias("n_rows"),
        F.count(F.lit(1)).alias("n_variants"),
        F.min("first_line").alias("kept_src_line"),
    )
    return per_id.where(F.col("n_rows") > 1).select(
        "physical_id", "n_rows", "n_variants", "kept_src_line"
    )


def segment_quarantine(segments: DataFrame) -> DataFrame:
    """Raw segment rows the report does not use, with the reason.

    ``bad_id`` for ids that are not plain integers, ``duplicate_id`` for any
    later row of an id whose first row is kept.
    """
    with_id = segments.withColumn("physical_id", numeric_id("physicalid"))
    bad = with_id.where(F.col("physical_id").isNull()).select(
        "src_line", "physicalid", F.lit("bad_id").alias("reason")
    )
    good = with_id.where(F.col("physical_id").isNotNull())
    kept = good.groupBy("physical_id").agg(F.min("src_line").alias("kept_line"))
    later = good.join(kept, "physical_id").where(F.col("src_line") != F.col("kept_line"))
    dup = later.select("src_line", "physicalid", F.lit("duplicate_id").alias("reason"))
    return bad.unionByName(dup)
