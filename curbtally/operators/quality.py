"""Where rows go missing: quarantines, match rates and input profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbtally.functions.csv import raw_csv_fields
from curbtally.operators.joins import broadcast_if_small
from curbtally.operators.matching import build_address_index, lookup_segment, segment_ranges
from curbtally.operators.violations import (
    FIRST_YEAR,
    LAST_YEAR,
    clean_violations,
    parse_violation_fields,
)
from curbtally.schemas import VIOLATION_USED_FIELDS

RAW_VIOLATION_COLUMNS = ("summons_number", "src_file", *VIOLATION_USED_FIELDS)

# Reasons a violation record is not counted, in the order they are tested.
QUARANTINE_REASONS = (
    "bad_date",
    "year_out_of_range",
    "unknown_county",
    "unknown_street",
    "bad_house_number",
    "no_range_match",
    "matched_segment_zero",
)


def violation_quarantine(violations: DataFrame, segments: DataFrame) -> DataFrame:
    """Every violation row the report does not count, with the first failing reason.

    All tests are per row and map-side: the index keys and the resolved
    ranges are broadcast lookups, so the violation rows are never shuffled.
    """
    parsed = parse_violation_fields(violations, keep=RAW_VIOLATION_COLUMNS)
    keys = broadcast_if_small(
        build_address_index(segments).select("street", "borocode", F.lit(True).alias("indexed"))
    )
    keyed = parsed.join(keys, ["street", "borocode"], "left")
    looked = lookup_segment(keyed, segment_ranges(segments))
    reason = (
        F.when(F.col("year").isNull(), F.lit("bad_date"))
        .when(~F.col("year").between(FIRST_YEAR, LAST_YEAR), F.lit("year_out_of_range"))
        .when(F.col("borocode").isNull(), F.lit("unknown_county"))
        .when(F.col("indexed").isNull(), F.lit("unknown_street"))
        .when(F.col("house_no").isNull(), F.lit("bad_house_number"))
        .when(F.col("physical_id").isNull(), F.lit("no_range_match"))
        .when(F.col("physical_id") == 0, F.lit("matched_segment_zero"))
    )
    tagged = looked.withColumn("reason", reason)
    return tagged.where(F.col("reason").isNotNull()).select(*RAW_VIOLATION_COLUMNS, "reason")


def match_rate_by_borough_year(violations: DataFrame, segments: DataFrame) -> DataFrame:
    """Share of clean violations counted for a segment, per borough and year."""
    looked = lookup_segment(clean_violations(violations, keep=()), segment_ranges(segments))
    per_group = looked.groupBy("borocode", "year").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("physical_id") > 0, F.lit(1))).alias("n_matched"),
    )
    return per_group.select(
        "borocode", "year", "n_rows", "n_matched",
        (F.col("n_matched") / F.col("n_rows")).alias("match_rate"),
    )


def address_index_size(segments: DataFrame) -> DataFrame:
    """One row: index keys, listings and segments, in a single aggregate."""
    listed = segments.select(
        F.explode(F.array(
            F.struct(F.col("st_label_key").alias("street"), F.lit(0).alias("marker")),
            F.struct(F.col("full_stree_key").alias("street"), F.lit(0).alias("marker")),
            F.struct(F.lit(None).cast("string").alias("street"), F.lit(1).alias("marker")),
        )).alias("l"),
        "borocode",
    ).select("l.*", "borocode")
    listing = (F.col("marker") == 0) & F.col("street").isNotNull() & F.col("borocode").isNotNull()
    return listed.agg(
        F.count_distinct(F.when(listing, F.struct("street", "borocode"))).alias("n_keys"),
        F.count(F.when(listing, F.lit(1))).alias("n_entries"),
        F.count(F.when(F.col("marker") == 1, F.lit(1))).alias("n_segments"),
    )


def csv_width_profile(violation_lines: DataFrame, segment_lines: DataFrame) -> DataFrame:
    """Lines per (source, number of fields) over both line tables."""
    tagged = violation_lines.select(F.lit("violations").alias("source"), "line").unionByName(
        segment_lines.select(F.lit("centerline").alias("source"), "line")
    )
    widths = tagged.select("source", F.size(raw_csv_fields("line")).cast("int").alias("n_fields"))
    return widths.groupBy("source", "n_fields").agg(F.count(F.lit(1)).alias("n_lines"))
