"""Violation records: projection, filters and parsed join fields.

Violations are the large, growing table. Everything here is a narrow
transformation (no shuffle) except the summaries at the end, and only the
used columns are read, so the scan prunes the other 39 fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbtally.functions import (
    borough_code,
    fiscal_year,
    house_number,
    house_number_strict,
    issue_date,
    issue_year,
    street_key,
)
from curbtally.operators.joins import DEFAULT_BROADCAST_ROWS
from curbtally.schemas import REPORT_YEARS, VIOLATION_COLUMNS, VIOLATION_USED_FIELDS
from curbtally.session import shared_dir

FIRST_YEAR, LAST_YEAR = REPORT_YEARS[0], REPORT_YEARS[-1]


def project_violations(violations: DataFrame) -> DataFrame:
    """The four used fields and ``src_file``, unchanged."""
    return violations.select(*VIOLATION_USED_FIELDS, "src_file")


def filter_date_shape(violations: DataFrame) -> DataFrame:
    """Rows whose issue date contains a slash; nothing is parsed yet."""
    return violations.where(F.col("issue_date").contains("/")).select(
        "summons_number", "src_file", "issue_date"
    )


def filter_year_range(violations: DataFrame, first_year: int = FIRST_YEAR,
                      last_year: int = LAST_YEAR) -> DataFrame:
    """Rows with a valid issue date in the year range, with that ``year``."""
    with_year = violations.select(
        "summons_number", "src_file", issue_year("issue_date").alias("year")
    )
    return with_year.where(F.col("year").between(first_year, last_year))


def filter_known_borough(violations: DataFrame) -> DataFrame:
    """Rows whose county code maps to a borough, with that ``borocode``."""
    with_boro = violations.select(
        "summons_number", "src_file", "violation_county",
        borough_code("violation_county").alias("borocode"),
    )
    return with_boro.where(F.col("borocode").isNotNull())


def parse_violation_fields(violations: DataFrame, keep=("summons_number", "src_file"),
                           strict: bool = False) -> DataFrame:
    """Year, borough, house number and street key next to the kept columns.

    The parsed fields come out of a generator: filters and lookups on them
    then read the values instead of parsing each field again.
    """
    number = house_number_strict if strict else house_number
    parsed = F.struct(
        issue_year("issue_date").alias("year"),
        borough_code("violation_county").alias("borocode"),
        number("house_number").alias("house_no"),
        street_key("street_name").alias("street"),
    )
    return violations.select(*keep, F.inline(F.array(parsed)))


def is_clean(year="year", borocode="borocode", first_year: int = FIRST_YEAR,
             last_year: int = LAST_YEAR) -> F.Column:
    return F.col(year).isin(*range(first_year, last_year + 1)) & F.col(borocode).isNotNull()


def clean_violations(violations: DataFrame, keep=("summons_number", "src_file"),
                     strict: bool = False) -> DataFrame:
    """Records with a valid in-range date and a known borough, fields parsed.

    Nothing is deduplicated: identical records all stay.
    """
    parsed = parse_violation_fields(violations, keep, strict)
    return parsed.where(is_clean())


def issue_years(violations: DataFrame) -> DataFrame:
    """Each distinct non-null issue date with its calendar year."""
    dates = violations.select("issue_date").where(F.col("issue_date").isNotNull()).distinct()
    return dates.select("issue_date", issue_year("issue_date").alias("issue_year"))


def county_boroughs(violations: DataFrame) -> DataFrame:
    """Each distinct non-null county code with its borough code."""
    codes = violations.select("violation_county").where(F.col("violation_county").isNotNull()).distinct()
    return codes.select("violation_county", borough_code("violation_county").alias("borocode"))


def house_numbers(violations: DataFrame, strict: bool = False) -> DataFrame:
    """Each distinct non-null house number with its parsed value."""
    values = violations.select("house_number").where(F.col("house_number").isNotNull()).distinct()
    if strict:
        return values.select("house_number", house_number_strict("house_number").alias("house_no_strict"))
    return values.select("house_number", house_number("house_number").alias("house_no"))


def repeated_violation_rows(violations: DataFrame, few: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Summons numbers on more than one row, telling copies from different records.

    Numbers are counted first, on one column. Up to ``few`` repeated ones,
    each task drops all other rows before it reads their fields. Rows are
    compared by a digest of all fields, so no shuffle carries the wide columns.
    """
    shared_dir(violations.sparkSession)
    repeated = (
        violations.groupBy(F.col("summons_number").alias("repeated_number")).agg(F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_rows") > 1).select("repeated_number").checkpoint(eager=True)
    )
    # Null fields are written out, which tells them from empty ones.
    record = F.to_json(F.struct(*VIOLATION_COLUMNS, "src_file"), {"ignoreNullFields": "false"})
    digest = ("summons_number", "src_file", F.sha2(record, 256).alias("digest"))
    same = F.col("summons_number").eqNullSafe(F.col("repeated_number"))
    if repeated.count() <= few:
        rows = violations.join(F.broadcast(repeated), same, "left_semi").select(*digest)
    else:
        rows = violations.select(*digest).join(repeated, same, "left_semi")
    versions = rows.groupBy("summons_number", "src_file", "digest").agg(F.count(F.lit(1)).alias("n"))
    return versions.groupBy("summons_number").agg(
        F.sum("n").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct"),
        F.size(F.collect_set("src_file")).cast("long").alias("n_files"),
    )


def late_file_records(violations: DataFrame) -> DataFrame:
    """Per violation file: records dated in an earlier or later fiscal year than the file's.

    A file's fiscal year is the ``fyYYYY`` in its name; a record's is that of
    its issue date (July to June). Records without a valid date are counted
    in ``n_rows`` only.
    """
    dated = violations.select(
        "src_file",
        F.regexp_extract("src_file", r"fy([0-9]{4})", 1).alias("fy_text"),
        fiscal_year(issue_date("issue_date")).alias("record_fy"),
    ).withColumn("file_fy", F.when(F.col("fy_text") != "", F.col("fy_text").cast("int")))
    return dated.groupBy("src_file").agg(
        F.max("file_fy").alias("file_fiscal_year"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count("record_fy").alias("n_dated"),
        F.count(F.when(F.col("record_fy") < F.col("file_fy"), 1)).alias("n_from_earlier_years"),
        F.count(F.when(F.col("record_fy") > F.col("file_fy"), 1)).alias("n_from_later_years"),
    )


# Shapes of house numbers that do not parse, tested in this order. White
# space is written out because the two regex engines define it differently.
HOUSE_NUMBER_SHAPES = (
    ("overflow", r"^[+]?[0-9]+$"),                         # digits only, but beyond 64 bits
    ("non_ascii", r"[^\x00-\x7F]"),                        # full-width digits and other letters
    ("fraction", r"/"),
    ("decimal", r"[.]"),
    ("letter_suffix", r"^[0-9][0-9 \t\n\x0B\f\r-]*[A-Za-z]+$"),
    ("letters_only", r"^[A-Za-z]+$"),
    ("signs_or_spaces", r"^[ \t\n\x0B\f\r+-]+$"),
)


def house_number_shapes(violations: DataFrame) -> DataFrame:
    """House numbers that do not parse, grouped by shape, to guide the parser's rules.

    Rows are counted per distinct value first (combined map-side), so a
    value repeated on many rows costs one row in the shuffle. Columns:
    shape, n_rows, n_values and example (the smallest value of the shape).
    """
    per_value = violations.where(F.col("house_number").isNotNull()).groupBy("house_number").agg(
        F.count(F.lit(1)).alias("n")
    )
    bad = per_value.where(house_number("house_number").isNull())
    joined = F.regexp_replace("house_number", r"[ \t\n\x0B\f\r-]", "")
    shape = None
    for name, pattern in HOUSE_NUMBER_SHAPES:
        text = joined if name == "overflow" else F.col("house_number")
        cond = text.rlike(pattern)
        shape = F.when(cond, F.lit(name)) if shape is None else shape.when(cond, F.lit(name))
    shaped = bad.withColumn("shape", shape.otherwise(F.lit("other")))
    return shaped.groupBy("shape").agg(
        F.sum("n").alias("n_rows"),
        F.count(F.lit(1)).alias("n_values"),
        F.min("house_number").alias("example"),
    )
