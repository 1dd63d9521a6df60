"""Recovering violations that the match loses, and comparing matches under two segment releases."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbtally.functions import borough_code, house_number, issue_year, street_key
from curbtally.operators.joins import broadcast_if_small
from curbtally.operators.matching import (
    BUCKET_WIDTH,
    LONG_MAX,
    MAX_BUCKETS,
    address_counts,
    bucketed,
    build_address_index,
    lookup_segment,
    segment_listings,
    segment_ranges,
    side_ranges,
)
from curbtally.operators.violations import FIRST_YEAR, LAST_YEAR
from curbtally.schemas import COUNTY_ALIASES
from curbtally.session import shared_dir

SIDE = ("street", "borocode", "parity")


def range_gaps(segments: DataFrame) -> DataFrame:
    """The house numbers between segments: disjoint gaps per (street, borocode, parity).

    Each gap names the nearest range below it (``below``: its high bound and
    id) and above it (``above``: its low bound and id), NULL at the ends of a
    street; of several equally near ones, the lowest id. Blank ranges (both
    bounds 0) count as none. The gaps come from the segment dimension alone.
    """
    sides = side_ranges(segment_listings(segments), "physical_id").where((F.col("low") != 0) | (F.col("high") != 0))
    # One row per low bound, with the range that reaches furthest from there; negated ids make the lowest win.
    starts = sides.groupBy(*SIDE, "low").agg(
        F.min("physical_id").alias("id"), F.max(F.struct("high", (-F.col("physical_id")).alias("id"))).alias("reach")
    )
    in_side = Window.partitionBy(*SIDE).orderBy("low")
    before = F.max("reach").over(in_side.rowsBetween(Window.unboundedPreceding, -1))
    above = F.struct(F.col("low").alias("bound"), "id")
    inner = starts.select(*SIDE, before.alias("before"), above.alias("above")).select(
        *SIDE,
        F.coalesce(F.when(F.col("before.high") < LONG_MAX, F.col("before.high") + 1), F.when(F.col("before").isNull(), F.lit(0)), F.lit(LONG_MAX)).alias("start"),
        (F.col("above.bound") - 1).alias("end"), "before", "above",
    )
    last = starts.groupBy(*SIDE).agg(F.max("reach").alias("before")).where(F.col("before.high") < LONG_MAX).select(
        *SIDE, (F.col("before.high") + 1).alias("start"), F.lit(LONG_MAX).alias("end"), "before", F.lit(None).cast("struct<bound:bigint,id:bigint>").alias("above")
    )
    gaps = inner.unionByName(last).where(F.col("start") <= F.col("end"))
    below = F.when(F.col("before").isNotNull(), F.struct(F.col("before.high").alias("bound"), (-F.col("before.id")).alias("id")))
    return gaps.select(
        *SIDE, bucketed("start", "end", BUCKET_WIDTH, MAX_BUCKETS).alias("bucket"),
        F.col("start").alias("low"), F.col("end").alias("high"), below.alias("below"), "above",
    )


def nearest_range_suggestions(clean: DataFrame, segments: DataFrame) -> DataFrame:
    """For addresses on a known street that fit no segment: the nearest range and its distance.

    An address is looked up in the one gap that holds its number, so it meets
    two ranges at most, however long its street is. Both lookups are map-side.
    """
    addresses = address_counts(clean.where(F.col("house_no") > 0))
    unmatched = lookup_segment(addresses, segment_ranges(segments)).where(F.col("physical_id").isNull()).drop("physical_id")
    keys = broadcast_if_small(build_address_index(segments).select("street", "borocode"))
    known = unmatched.join(keys, ["street", "borocode"], "left_semi")
    shared_dir(clean.sparkSession)
    placed = lookup_segment(known, range_gaps(segments).checkpoint(eager=True), rank="below", payload=("above",))
    near = F.array_min(F.array_compact(F.array(
        F.when(F.col("below").isNotNull(), F.struct((F.col("house_no") - F.col("below.bound")).alias("distance"), F.col("below.id").alias("id"))),
        F.when(F.col("above").isNotNull(), F.struct((F.col("above.bound") - F.col("house_no")).alias("distance"), F.col("above.id").alias("id"))),
    )))
    return placed.withColumn("near", near).select(
        "street", "borocode", "house_no", F.col("near.id").alias("nearest_id"), F.col("near.distance").alias("distance"), "n_rows"
    )


def centerline_update_impact(clean: DataFrame, old_segments: DataFrame, new_segments: DataFrame) -> DataFrame:
    """Violations per segment before, segment after and year when a new release replaces the old one.

    Both arguments are clean segments. Each violation is looked up in both
    releases in one map-side pass; only counts are shuffled.
    """
    assigned = clean.select("street", "borocode", "house_no", "year")
    for name, segments in (("old_id", old_segments), ("new_id", new_segments)):
        assigned = lookup_segment(assigned, segment_ranges(segments)).withColumnRenamed("physical_id", name)
    old, new = F.col("old_id"), F.col("new_id")
    change = (
        F.when(old == new, "same").when(old.isNotNull() & new.isNotNull(), "moved")
        .when(old.isNotNull(), "lost").when(new.isNotNull(), "gained").otherwise("unmatched")
    )
    counts = assigned.groupBy("old_id", "new_id", "year").agg(F.count("*").alias("n"))
    return counts.select("old_id", "new_id", "year", change.alias("change"), "n")


def county_alias_suggestions(violations: DataFrame, segments: DataFrame) -> DataFrame:
    """For each unknown county code: how many of its violations would fit in each borough, and the best one.

    Rows are counted per code and address before they are tried in the five
    boroughs, so a common address costs five lookups in all.
    """
    unknown = violations.select("violation_county", F.inline(F.array(F.struct(
        issue_year("issue_date").alias("year"), house_number("house_number").alias("house_no"), street_key("street_name").alias("street")
    )))).where(F.col("year").between(FIRST_YEAR, LAST_YEAR) & borough_code("violation_county").isNull())
    addresses = unknown.groupBy("violation_county", "street", "house_no").agg(F.count("*").alias("n"))
    boroughs = sorted(COUNTY_ALIASES)
    tried = addresses.withColumn("borocode", F.explode(F.array(*map(F.lit, boroughs))))
    looked = lookup_segment(tried, segment_ranges(segments))
    fits = [F.sum(F.when((F.col("borocode") == code) & (F.col("physical_id") > 0), F.col("n")).otherwise(0)).alias(f"fits_{code}") for code in boroughs]
    per_code = looked.groupBy("violation_county").agg(F.sum(F.when(F.col("borocode") == boroughs[0], F.col("n"))).alias("n_rows"), *fits)
    best = F.greatest(*[F.col(f"fits_{code}") for code in boroughs])
    suggested = F.coalesce(*[F.when((F.col(f"fits_{code}") == best) & (best > 0), F.lit(code)) for code in boroughs])
    return per_code.withColumn("suggested_borocode", suggested.cast("int"))
