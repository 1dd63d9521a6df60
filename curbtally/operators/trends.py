"""Yearly counts per segment, zero filling and the least-squares trend.

The slope is fitted over only the years that have violations. With x the
year and y its count over those k years it is
``(k*Sxy - Sx*Sy) / (k*Sxx - Sx*Sx)``; it is 0.0 with fewer than two years.
The sums are exact integers and the division happens once, in double. Years
are counted from the first report year, which leaves both integers unchanged
and keeps them far from overflow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbtally.functions import issue_year
from curbtally.operators.joins import broadcast_if_small
from curbtally.operators.matching import lookup_segment, segment_ranges
from curbtally.operators.violations import clean_violations
from curbtally.schemas import REPORT_YEARS, year_column

FIRST_YEAR, LAST_YEAR = REPORT_YEARS[0], REPORT_YEARS[-1]
COUNT_COLUMNS = [year_column(y) for y in REPORT_YEARS]


def slope(k, sx, sy, sxy, sxx) -> F.Column:
    """Least-squares slope from exact sums; 0.0 when the denominator is 0."""
    num = k * sxy - sx * sy
    den = k * sxx - sx * sx
    return F.coalesce(num.cast("double") / F.nullif(den, F.lit(0)).cast("double"), F.lit(0.0))


def slope_of_counts(count_cols=COUNT_COLUMNS, years=REPORT_YEARS) -> F.Column:
    """Slope over the non-zero ones of the yearly count columns."""
    base = years[0]
    k = sx = sy = sxy = sxx = F.lit(0).cast("bigint")
    for col_name, year in zip(count_cols, years):
        c = F.col(col_name)
        present = F.when(c > 0, F.lit(1)).otherwise(F.lit(0)).cast("bigint")
        x = F.lit(year - base).cast("bigint")
        k = k + present
        sx = sx + present * x
        sxx = sxx + present * x * x
        sy = sy + c
        sxy = sxy + c * x
    return slope(k, sx, sy, sxy, sxx)


def yearly_columns(year_col: str = "year", n_col=None, years=REPORT_YEARS):
    """Aggregates spreading counts over one column per year (0 when absent)."""
    value = F.col(n_col) if n_col else F.lit(1).cast("bigint")
    return [
        F.coalesce(F.sum(F.when(F.col(year_col) == y, value)), F.lit(0)).cast("bigint").alias(year_column(y))
        for y in years
    ]


def with_trend(per_key: DataFrame, key: str = "physical_id") -> DataFrame:
    return per_key.select(key, *COUNT_COLUMNS, slope_of_counts().alias("ols_coef"))


def counted_violations(clean: DataFrame, segments: DataFrame, ranges: DataFrame | None = None) -> DataFrame:
    """Clean violations that the report counts, each with its segment id.

    A map-side lookup in the disjoint resolved ranges gives every row its
    lowest fitting segment; rows without one, or won by id 0, are dropped.
    The violation rows are not shuffled.
    """
    ranges = segment_ranges(segments) if ranges is None else ranges
    return lookup_segment(clean, ranges).where(F.col("physical_id") > 0)


def segment_counts(counted: DataFrame) -> DataFrame:
    """Five yearly counts per segment, in one aggregate with map-side combining.

    Its keys are segment ids, bounded by the city, so a hot segment leaves
    each task as a single row.
    """
    return counted.groupBy("physical_id").agg(*yearly_columns())


def borough_year_trend(clean: DataFrame, segments: DataFrame) -> DataFrame:
    """Counted violations per borough and report year, with the slope rule of the report."""
    counted = counted_violations(clean, segments)
    return with_trend(counted.groupBy("borocode").agg(*yearly_columns()), key="borocode")


def segment_year_rows(clean: DataFrame, segments: DataFrame) -> DataFrame:
    """Counted violations as ``(physical_id, year, n)``, one row per key."""
    return counted_violations(clean, segments).groupBy("physical_id", "year").agg(
        F.count(F.lit(1)).alias("n")
    )


def per_segment_counts(rows: DataFrame) -> DataFrame:
    """Five yearly counts per segment from ``(physical_id, year, n)`` rows."""
    return rows.groupBy("physical_id").agg(*yearly_columns(n_col="n"))


def complete_report(ids: DataFrame, per_segment: DataFrame) -> DataFrame:
    """Every id with its counts and slope; ids without violations get zeros.

    Both sides are keyed by segment id, so they are bounded by the segment
    dimension.
    """
    stats = with_trend(per_segment)
    joined = ids.select("physical_id").join(stats, "physical_id", "left")
    return joined.select(
        "physical_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in COUNT_COLUMNS],
        F.coalesce(F.col("ols_coef"), F.lit(0.0)).alias("ols_coef"),
    )


def dated_segment_rows(segment_dates: DataFrame) -> DataFrame:
    """Matched dates with a valid calendar year: ``physical_id, year``."""
    dated = segment_dates.select("physical_id", issue_year("issue_date").alias("year"))
    return dated.where(F.col("year").isNotNull())


def count_by_segment_year(segment_dates: DataFrame) -> DataFrame:
    """Matched dates counted per (physical_id, year); no year range applies."""
    return dated_segment_rows(segment_dates).groupBy("physical_id", "year").agg(
        F.count(F.lit(1)).alias("n")
    )


def collect_year_series(counts: DataFrame) -> DataFrame:
    """Each segment's (year, n) pairs in ascending year order.

    A list holds one entry per distinct year, so its length is bounded.
    """
    return counts.groupBy("physical_id").agg(
        F.sort_array(F.collect_list(F.struct("year", "n"))).alias("series")
    )


def zero_fill_years(counts: DataFrame) -> DataFrame:
    """Counts spread over the report years, 0 where missing; other years add nothing."""
    return counts.groupBy("physical_id").agg(*yearly_columns(n_col="n"))


def ols_trend(counts: DataFrame) -> DataFrame:
    """Slope and number of fitted years per segment, over report years only."""
    in_range = counts.where(F.col("year").between(FIRST_YEAR, LAST_YEAR) & (F.col("n") > 0))
    x = (F.col("year") - F.lit(FIRST_YEAR)).cast("bigint")
    sums = in_range.groupBy("physical_id").agg(
        F.count(F.lit(1)).alias("k"),
        F.sum(x).alias("sx"),
        F.sum("n").alias("sy"),
        F.sum(x * F.col("n")).alias("sxy"),
        F.sum(x * x).alias("sxx"),
    )
    return sums.select(
        "physical_id",
        F.col("k").cast("int").alias("n_years"),
        slope(F.col("k"), F.col("sx"), F.col("sy"), F.col("sxy"), F.col("sxx")).alias("ols_coef"),
    )


def sort_by_key(counts: DataFrame) -> DataFrame:
    """Counts in one global ascending order by (physical_id, year).

    A range-partitioned sort: every task sorts one key range.
    """
    return counts.orderBy("physical_id", "year")


def join_all_segments(ids: DataFrame, segment_dates: DataFrame) -> DataFrame:
    """Every segment id with its yearly counts from matched dates, zeros if none."""
    counts = per_segment_counts(
        dated_segment_rows(segment_dates).where(F.col("year").between(FIRST_YEAR, LAST_YEAR))
        .withColumn("n", F.lit(1).cast("bigint"))
    )
    joined = ids.select("physical_id").join(counts, "physical_id", "left")
    return joined.select(
        "physical_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in COUNT_COLUMNS]
    )


def matched_dates_report(segment_dates: DataFrame) -> DataFrame:
    """Zero-filled yearly counts and slope per id found in the matched dates."""
    dated = dated_segment_rows(segment_dates).where(F.col("year").between(FIRST_YEAR, LAST_YEAR))
    per_segment = dated.groupBy("physical_id").agg(*yearly_columns())
    return with_trend(per_segment)


def top_rising_segments(report: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` segments with the steepest rise; ties go to the lower id.

    ``limit`` after ``orderBy`` keeps the top rows per task and merges those,
    so only ``n`` rows per task move; ranks are numbered on that small result.
    """
    top = report.select(
        "physical_id", "ols_coef", sum(F.col(c) for c in COUNT_COLUMNS).alias("total")
    ).orderBy(F.col("ols_coef").desc(), F.col("physical_id").asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("ols_coef").desc(), F.col("physical_id").asc()))
    return top.select(rank.cast("int").alias("rank"), "physical_id", "ols_coef", "total")


def segments_without_violations(report: DataFrame) -> DataFrame:
    """Segments whose five yearly counts are all 0."""
    none = F.lit(True)
    for c in COUNT_COLUMNS:
        none = none & (F.col(c) == 0)
    return report.where(none).select("physical_id")


def street_year_counts(rows: DataFrame, segments: DataFrame) -> DataFrame:
    """Counted violations per (st_label_key, borocode, year) of the matched segment."""
    labels = broadcast_if_small(segments.select("physical_id", "st_label_key", "borocode"))
    return rows.join(labels, "physical_id").groupBy("st_label_key", "borocode", "year").agg(
        F.sum("n").alias("n")
    )


def report_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Segments whose yearly counts or slope differ between two reports.

    A segment found in only one report counts as all zeros in the other.
    Columns: physical_id, changed_years (years whose count changed,
    ascending), delta_total (change of the five-year total), ols_before and
    ols_after (NULL where the segment is missing). Both reports have one row
    per segment, so the join works on dimension-sized data.
    """
    def side(df, tag):
        return df.select("physical_id", *[F.col(c).alias(f"{tag}_{c}") for c in COUNT_COLUMNS],
                         F.col("ols_coef").alias(f"ols_{tag}"))

    joined = side(before, "before").join(side(after, "after"), "physical_id", "full")
    diffs = [
        F.when(F.coalesce(F.col(f"before_{c}"), F.lit(0)) != F.coalesce(F.col(f"after_{c}"), F.lit(0)), F.lit(y))
        for c, y in zip(COUNT_COLUMNS, REPORT_YEARS)
    ]
    changed = F.filter(F.array(*diffs), lambda y: y.isNotNull())
    delta = sum(F.coalesce(F.col(f"after_{c}"), F.lit(0)) - F.coalesce(F.col(f"before_{c}"), F.lit(0))
                for c in COUNT_COLUMNS)
    out = joined.select(
        "physical_id", changed.alias("changed_years"), delta.cast("bigint").alias("delta_total"),
        "ols_before", "ols_after",
    )
    return out.where((F.size("changed_years") > 0) | ~F.col("ols_before").eqNullSafe(F.col("ols_after")))


def fleet_plate_share(violations: DataFrame, segments: DataFrame, min_violations: int = 20) -> DataFrame:
    """Per segment: counted violations, those of fleet plates, and their share.

    A fleet plate is one with at least ``min_violations`` records in the
    violation table. Plate counts combine map-side; the fleet plates are few
    and are broadcast after their size check, so the counted violations are
    looked up without a shuffle.
    """
    plates = violations.where(F.col("plate_id").isNotNull()).groupBy("plate_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    fleet = plates.where(F.col("n") >= min_violations).select("plate_id", F.lit(True).alias("fleet"))
    counted = counted_violations(clean_violations(violations, keep=("plate_id",)), segments)
    tagged = counted.join(broadcast_if_small(fleet), "plate_id", "left")
    per_segment = tagged.groupBy("physical_id").agg(
        F.count(F.lit(1)).alias("n_counted"),
        F.count(F.when(F.col("fleet"), F.lit(1))).alias("n_fleet"),
    )
    return per_segment.select(
        "physical_id", "n_counted", "n_fleet", (F.col("n_fleet") / F.col("n_counted")).alias("fleet_share")
    )
