"""Assigning violation addresses to street segments.

A segment is listed under both of its street names and its borough. A
house number h fits a segment when h is even and ``r_low <= h <= r_high``,
or odd and ``l_low <= h <= l_high``. Among fitting segments the lowest id
wins, so every address gets at most one segment.

How the match runs at scale:

* The per-row assignment uses *resolved ranges*: disjoint house-number
  intervals per (street, borocode, parity), each carrying its winning
  segment, computed from the segment dimension alone. A violation lies in
  at most one interval, so it is looked up map-side by a broadcast join,
  with no shuffle and no pairs.
* Queries that list every fit (fit counts, ambiguous addresses) reduce the
  violations to distinct addresses first.
* Each side of a segment becomes *range entries* keyed by
  ``(street, borocode, parity, bucket)``, a bucket being a block of
  ``BUCKET_WIDTH`` house numbers. An address probes its own bucket, so it
  compares against the few segments near its number instead of every
  segment of a long street. Entries wider than ``MAX_BUCKETS`` buckets go to
  one catch-all bucket that every address also probes, so the match stays
  exact whatever the ranges.
* The entries come from the segment dimension; they are broadcast after a
  row-count check, so the probe side is never shuffled for the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbtally.operators.joins import DEFAULT_BROADCAST_ROWS, broadcast_if_small
from curbtally.operators.segments import filter_numeric_ids, parse_segment_row
from curbtally.session import shared_dir

# House numbers per bucket of the range join.
BUCKET_WIDTH = 100
# Entries spanning more buckets than this are probed through the catch-all bucket.
MAX_BUCKETS = 64
CATCH_ALL_BUCKET = -1
# Largest house number or bound; a range ending here has no cut after it.
LONG_MAX = 9223372036854775807

ADDRESS_KEYS = ("street", "borocode", "house_no")


def segment_listings(segments: DataFrame, rank: str = "physical_id", payload=()) -> DataFrame:
    """One row per (street name, borough) listing of a segment.

    ``segments`` carries ``st_label_key``, ``full_stree_key``, ``borocode``
    and the four bounds. A NULL name or borough gives no listing; a segment
    whose two names are equal is listed twice under that name.
    """
    cols = [rank, *payload, "l_low", "l_high", "r_low", "r_high"]
    cols = list(dict.fromkeys(cols))
    listed = segments.where(F.col("borocode").isNotNull()).select(
        F.explode(F.array("st_label_key", "full_stree_key")).alias("street"),
        "borocode",
        *cols,
    )
    return listed.where(F.col("street").isNotNull())


def build_address_index(segments: DataFrame) -> DataFrame:
    """Per (street, borocode): number of listings and the listed ids, ascending.

    Repeats are kept. Key sizes are bounded by the segments of one street.
    """
    listings = segment_listings(segments)
    return listings.groupBy("street", "borocode").agg(
        F.count(F.lit(1)).alias("n_entries"),
        F.sort_array(F.collect_list("physical_id")).alias("physical_ids"),
    )


def range_entries(listings: DataFrame, rank: str = "physical_id", payload=(),
                  bucket_width: int = BUCKET_WIDTH, max_buckets: int = MAX_BUCKETS) -> DataFrame:
    """Bucketed side ranges: ``street, borocode, parity, bucket, low, high, rank, payload``.

    Parity 0 is the right (even) side, parity 1 the left (odd) side. Ranges
    with a NULL bound or ``low > high`` fit nothing and are left out. A
    segment listed twice under one key gives one entry per side.
    """
    usable = side_ranges(listings, rank, payload).distinct()
    return usable.select(
        "street", "borocode", "parity", bucketed("low", "high", bucket_width, max_buckets).alias("bucket"),
        "low", "high", rank, *payload,
    )


def segment_entries(segments: DataFrame, rank: str = "physical_id", payload=()) -> DataFrame:
    """Range entries of clean segments, broadcast when their count allows."""
    return broadcast_if_small(range_entries(segment_listings(segments, rank, payload), rank, payload))


def side_ranges(listings: DataFrame, rank: str, payload=()) -> DataFrame:
    """One row per listing side that can fit a number: key, parity, low, high, rank, payload."""
    sides = listings.select(
        "street", "borocode", rank, *payload,
        F.explode(F.array(
            F.struct(F.lit(0).alias("parity"), F.col("r_low").alias("low"), F.col("r_high").alias("high")),
            F.struct(F.lit(1).alias("parity"), F.col("l_low").alias("low"), F.col("l_high").alias("high")),
        )).alias("side"),
    ).select("street", "borocode", rank, *payload, "side.*")
    return sides.where(F.col("low").isNotNull() & F.col("high").isNotNull() & (F.col("low") <= F.col("high")))


def bucketed(low: str, high: str, bucket_width: int, max_buckets: int) -> F.Column:
    """The buckets a range spans, or only the catch-all bucket if it spans too many."""
    low_b = F.floor(F.col(low) / bucket_width)
    high_b = F.floor(F.col(high) / bucket_width)
    return F.explode(F.when(high_b - low_b < max_buckets, F.sequence(low_b, high_b)).otherwise(
        F.array(F.lit(CATCH_ALL_BUCKET).cast("bigint"))
    ))


def resolved_ranges(segments: DataFrame, rank: str = "physical_id", payload=(),
                    bucket_width: int = BUCKET_WIDTH, max_buckets: int = MAX_BUCKETS) -> DataFrame:
    """Disjoint house-number intervals per (street, borocode, parity), each with its winner.

    Every low bound and every high bound plus one cuts the number line of a
    key into elementary intervals; each interval is either inside a side
    range or outside it. The winner of an interval is the lowest-ranked
    range covering it, so a house number lies in at most one interval and
    that interval names its segment. Everything here runs on the segment
    dimension; the violations then need a single lookup per row.

    Repeated cut points only make empty intervals, which are dropped, and a
    segment listed twice under one key does not change a minimum, so no
    deduplication is needed.
    """
    key = ["street", "borocode", "parity"]
    sides = side_ranges(segment_listings(segments, rank, payload), rank, payload)
    cuts = sides.select(*key, F.explode(F.array(
        F.col("low"), F.when(F.col("high") < LONG_MAX, F.col("high") + 1)
    )).alias("start")).where(F.col("start").isNotNull())
    in_key = Window.partitionBy(*key).orderBy("start")
    # The last cut of a key ends nothing that is covered, unless a range reaches the largest value.
    end = F.coalesce(F.lead("start").over(in_key) - 1, F.lit(LONG_MAX).cast("bigint"))
    intervals = cuts.select(*key, "start", end.alias("end")).where(F.col("start") <= F.col("end"))
    entries = sides.select(
        "street", "borocode", "parity", bucketed("low", "high", bucket_width, max_buckets).alias("bucket"),
        "low", "high", rank, *payload,
    )
    probe = intervals.withColumnRenamed("parity", "side")
    # Both sides come from the dimension, so no hint is needed: a shuffle
    # moves only dimension rows, and adaptive execution may still broadcast.
    fits = probe_fits(probe, entries, house="start", parity_col="side")
    won = fits.groupBy("street", "borocode", "side", "start", "end").agg(
        F.min(rank).alias(rank), *[F.min_by(p, rank).alias(p) for p in payload]
    )
    return won.select(
        "street", "borocode", F.col("side").alias("parity"),
        bucketed("start", "end", bucket_width, max_buckets).alias("bucket"),
        F.col("start").alias("low"), F.col("end").alias("high"), rank, *payload,
    )


def segment_ranges(segments: DataFrame, rank: str = "physical_id", payload=()) -> DataFrame:
    """Resolved ranges of segments, written once to the shared checkpoint folder.

    Writing them cuts their lineage, so the size checks and the lookups read
    the same small table instead of computing it again.
    """
    ranges = resolved_ranges(segments, rank, payload)
    shared_dir(ranges.sparkSession)
    return ranges.checkpoint(eager=True)


def lookup_segment(df: DataFrame, ranges: DataFrame, house: str = "house_no",
                   rank: str = "physical_id", payload=()) -> DataFrame:
    """``df`` with the winning segment of each row's address (NULL without a fit).

    Two lookups, one by the row's bucket and one in the catch-all bucket;
    the intervals are disjoint, so at most one of them matches and every row
    comes out exactly once. Both are broadcast when the row count of
    ``ranges`` allows, so the rows of ``df`` are not shuffled.
    """
    out_cols = [rank, *payload]
    # One row count bounds both parts.
    hint = F.broadcast if ranges.count() <= DEFAULT_BROADCAST_ROWS else (lambda part: part)
    narrow = ranges.where(F.col("bucket") != CATCH_ALL_BUCKET)
    wide = ranges.where(F.col("bucket") == CATCH_ALL_BUCKET)
    base = df.withColumn("_parity", F.pmod(F.col(house), F.lit(2)).cast("int")) \
        .withColumn("_bucket", F.floor(F.col(house) / BUCKET_WIDTH))
    step = base
    for i, (part, bucket_col) in enumerate(((narrow, "_bucket"), (wide, None))):
        r = part.select(
            F.col("street").alias(f"_s{i}"), F.col("borocode").alias(f"_b{i}"),
            F.col("parity").alias(f"_p{i}"), F.col("bucket").alias(f"_k{i}"),
            F.col("low").alias(f"_lo{i}"), F.col("high").alias(f"_hi{i}"),
            *[F.col(c).alias(f"_{c}{i}") for c in out_cols],
        )
        cond = ((F.col("street") == F.col(f"_s{i}")) & (F.col("borocode") == F.col(f"_b{i}"))
                & (F.col("_parity") == F.col(f"_p{i}"))
                & F.col(house).between(F.col(f"_lo{i}"), F.col(f"_hi{i}")))
        if bucket_col:
            cond = cond & (F.col(bucket_col) == F.col(f"_k{i}"))
        step = step.join(hint(r), cond, "left")
    return step.select(
        *df.columns, *[F.coalesce(F.col(f"_{c}0"), F.col(f"_{c}1")).alias(c) for c in out_cols]
    )


def probe_fits(addresses: DataFrame, entries: DataFrame, how: str = "inner",
               house: str = "house_no", bucket_width: int = BUCKET_WIDTH,
               parity_col: str | None = None) -> DataFrame:
    """Every (address row, fitting entry) pair.

    Each address probes its own bucket and the catch-all bucket; an entry is
    in exactly one of the two, so no pair is produced twice. With
    ``how='left'`` addresses without a fit keep one row per probe with NULL
    entry columns.
    """
    parity = F.col(parity_col) if parity_col else F.pmod(F.col(house), F.lit(2)).cast("int")
    probe = addresses.withColumn("parity", parity).withColumn(
        "bucket",
        F.explode(F.array(F.floor(F.col(house) / bucket_width), F.lit(CATCH_ALL_BUCKET).cast("bigint"))),
    )
    a, e = probe.alias("a"), entries.alias("e")
    cond = (
        (F.col("a.street") == F.col("e.street")) & (F.col("a.borocode") == F.col("e.borocode"))
        & (F.col("a.parity") == F.col("e.parity")) & (F.col("a.bucket") == F.col("e.bucket"))
        & F.col(f"a.{house}").between(F.col("e.low"), F.col("e.high"))
    )
    entry_cols = [c for c in entries.columns
                  if c not in ("street", "borocode", "parity", "bucket", "low", "high")]
    joined = a.join(e, cond, how)
    return joined.select(*[F.col(f"a.{c}") for c in addresses.columns],
                         *[F.col(f"e.{c}") for c in entry_cols])


def resolve_addresses(addresses: DataFrame, entries: DataFrame, keys=ADDRESS_KEYS,
                      rank: str = "physical_id", payload=(), how: str = "left",
                      house: str = "house_no", carry=()) -> DataFrame:
    """Per distinct ``keys`` row: the lowest-ranked fitting entry and the fit count.

    ``addresses`` must hold one row per ``keys`` value; ``carry`` columns
    (such as row counts) are passed through. Output: keys, carry, ``rank``
    (NULL without a fit), the winner's ``payload`` columns and ``n_fits``.
    Entries are distinct per segment and side, so counting fits counts
    distinct segments. All aggregates are fixed-width, so they run as hash
    aggregates.
    """
    fits = probe_fits(addresses, entries, how, house)
    return fits.groupBy(*keys).agg(
        *[F.max(c).alias(c) for c in carry],
        F.min(rank).alias(rank),
        *[F.min_by(p, rank).alias(p) for p in payload],
        F.count(rank).alias("n_fits"),
    )


def address_counts(clean: DataFrame, keys=ADDRESS_KEYS) -> DataFrame:
    """Clean violation rows per distinct address, NULL keys included."""
    return clean.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"))


def join_address_range(clean: DataFrame, segments: DataFrame) -> DataFrame:
    """Per distinct (street, borocode, house_no): the winning id, fit count and rows."""
    resolved = resolve_addresses(address_counts(clean), segment_entries(segments), carry=("n_rows",))
    return resolved.select(*ADDRESS_KEYS, "physical_id", "n_fits", "n_rows")


def match_parity_range(clean: DataFrame, segments: DataFrame) -> DataFrame:
    """Every (address, fitting segment) pair among distinct clean addresses."""
    addresses = clean.where(F.col("street").isNotNull() & F.col("house_no").isNotNull()) \
        .select(*ADDRESS_KEYS).distinct()
    fits = probe_fits(addresses, segment_entries(segments))
    return fits.select(*ADDRESS_KEYS, "physical_id").distinct()


def ambiguous_address_matches(clean: DataFrame, segments: DataFrame) -> DataFrame:
    """Addresses whose number fits two or more segments, and the one chosen."""
    fits = probe_fits(address_counts(clean), segment_entries(segments))
    per_address = fits.groupBy(*ADDRESS_KEYS).agg(
        F.max("n_rows").alias("n_rows"),
        F.sort_array(F.collect_set("physical_id")).alias("physical_ids"),
    )
    return per_address.where(F.size("physical_ids") >= 2).select(
        *ADDRESS_KEYS,
        F.size("physical_ids").cast("bigint").alias("n_fits"),
        "physical_ids",
        F.get("physical_ids", 0).alias("chosen_id"),
        "n_rows",
    )


def assign_segment_ids(clean: DataFrame, segments: DataFrame) -> DataFrame:
    """Each clean violation with its segment id, NULL when nothing fits.

    A map-side lookup in the resolved ranges: no shuffle of the rows.
    """
    return lookup_segment(clean, segment_ranges(segments))


def filter_matched(assigned: DataFrame) -> DataFrame:
    """Violations whose segment id is above 0; id 0 and no match are dropped."""
    return assigned.where(F.col("physical_id") > 0).select(
        "summons_number", "src_file", "year", "physical_id"
    )


def unmatched_street_keys(clean: DataFrame, segments: DataFrame) -> DataFrame:
    """Clean rows per (street, borocode) whose key is not in the index."""
    per_key = clean.where(F.col("street").isNotNull()).groupBy("street", "borocode").agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    keys = broadcast_if_small(build_address_index(segments).select("street", "borocode"))
    return per_key.join(keys, ["street", "borocode"], "left_anti")


def raw_row_segments(segments: DataFrame) -> DataFrame:
    """Every raw row with a numeric id and an all-digit borough, parsed, not deduplicated."""
    parsed = parse_segment_row(filter_numeric_ids(segments))
    return parsed.where(F.col("borocode").isNotNull())


def join_address_any_row(strict_clean: DataFrame, segments: DataFrame) -> DataFrame:
    """The oldest rule: any raw row may match, the first in file order wins.

    ``strict_clean`` holds clean violations with strict house numbers in
    ``house_no``. Output per distinct address: winning ``src_line`` and
    ``physical_id`` (NULL without a fit) and ``n_rows``.
    """
    ranges = segment_ranges(raw_row_segments(segments), rank="src_line", payload=("physical_id",))
    resolved = lookup_segment(address_counts(strict_clean), ranges, rank="src_line", payload=("physical_id",))
    return resolved.select(
        "street", "borocode", F.col("house_no").alias("house_no_strict"),
        "src_line", "physical_id", "n_rows",
    )


# Street-type words and their short forms, used only to suggest spellings.
STREET_TYPE_ABBREVIATIONS = {
    "street": "st", "avenue": "av", "ave": "av", "road": "rd", "place": "pl", "terrace": "ter",
    "court": "ct", "drive": "dr", "boulevard": "blvd", "lane": "ln", "parkway": "pkwy",
}


def loose_street_key(street) -> F.Column:
    """A street key with outer spaces trimmed, inner runs of spaces collapsed and
    the last word abbreviated, for suggesting spellings (never for matching)."""
    squeezed = F.trim(F.regexp_replace(street, r"[ \t\n\x0B\f\r]+", " "))
    head = F.regexp_extract(squeezed, r"^(.* )?([^ ]*)$", 1)
    last = F.regexp_extract(squeezed, r"^(.* )?([^ ]*)$", 2)
    abbreviations = F.create_map(*[F.lit(x) for kv in STREET_TYPE_ABBREVIATIONS.items() for x in kv])
    return F.concat(head, F.coalesce(F.element_at(abbreviations, last), last))


def street_spelling_suggestions(clean: DataFrame, segments: DataFrame) -> DataFrame:
    """Unmatched (street, borocode) keys with an indexed key of the same borough
    that differs only in spacing or in the form of its street-type word.

    ``suggestion`` is the smallest such indexed key, NULL if there is none;
    ``n_candidates`` counts them. Both sides are per key, so the join works on
    key counts, not on violation rows.
    """
    unmatched = unmatched_street_keys(clean, segments).withColumn("loose", loose_street_key(F.col("street")))
    indexed = build_address_index(segments).select(
        F.col("street").alias("indexed"), "borocode", loose_street_key(F.col("street")).alias("loose")
    ).groupBy("loose", "borocode").agg(
        F.min("indexed").alias("suggestion"), F.count(F.lit(1)).alias("n_candidates")
    )
    joined = unmatched.join(broadcast_if_small(indexed), ["loose", "borocode"], "left")
    return joined.select(
        "street", "borocode", "n_rows", "suggestion",
        F.coalesce(F.col("n_candidates"), F.lit(0)).cast("bigint").alias("n_candidates"),
    )
