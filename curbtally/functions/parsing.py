"""Parsers for dates, county codes, house numbers, bounds, ids and street names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from curbtally.schemas import COUNTY_ALIASES

# A month/day/year date: one or two digits each for month and day, four for
# the year, and nothing else around them. There is no year 0000.
_DATE_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}\z"
# A clock time: 00 to 12 hours, 00 to 59 minutes, and A (before noon) or P.
_TIME_SHAPE = r"^(0[0-9]|1[0-2])[0-5][0-9][AP]\z"
# One or more ASCII digits, optionally after a single plus sign.
_UNSIGNED_NUMBER = r"^\+?[0-9]+\z"
# One or more ASCII digits and nothing else.
_DIGITS = r"^[0-9]+\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def issue_date(c) -> Column:
    """The date of a month/day/year text, or NULL if the text is not one.

    The shape test rejects time suffixes, two-digit years and ISO dates;
    ``try_to_date`` then rejects days that do not exist (leap years count).
    """
    c = _col(c)
    return F.when(c.rlike(_DATE_SHAPE), F.try_to_date(c, "M/d/yyyy"))


def issue_year(c) -> Column:
    """Calendar year of a month/day/year date, or NULL if the text is not one."""
    return F.year(issue_date(c)).cast("int")


def clock_hour(c) -> Column:
    """Hour 0 to 23 of a time such as '0845P' (20) or '1205A' (0), or NULL if the text is not one."""
    c = _col(c)
    hour = F.substring(c, 1, 2).cast("int") % 12 + F.when(c.endswith("P"), 12).otherwise(0)
    return F.when(c.rlike(_TIME_SHAPE), hour).cast("int")


def clock_minutes(c) -> Column:
    """Minutes since midnight of such a time, or NULL if the text is not one."""
    c = _col(c)
    return F.when(c.rlike(_TIME_SHAPE), clock_hour(c) * 60 + F.substring(c, 3, 2).cast("int")).cast("int")


def fiscal_year(date: Column, first_month: int = 7) -> Column:
    """Fiscal year of a date; a fiscal year runs from July to June and is named by its end."""
    return (F.year(date) + F.when(F.month(date) >= first_month, 1).otherwise(0)).cast("int")


def borough_code(c) -> Column:
    """Borough code 1 to 5 for an exact county alias, NULL otherwise."""
    c = _col(c)
    expr = None
    for code, aliases in COUNTY_ALIASES.items():
        cond = c.isin(*aliases)
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    return expr.cast("int")


def _to_bigint(text: Column, shape: str) -> Column:
    return F.when(text.rlike(shape), text.try_cast("bigint"))


def house_number(c) -> Column:
    """House number with its parts concatenated: blank or NULL is 0.

    White space of any kind and hyphens are removed; what remains must be ASCII digits,
    optionally after one '+', and fit 64 bits, else the result is NULL.
    """
    c = _col(c)
    joined = F.regexp_replace(c, r"(?U)[\s\-]", "")
    return (
        F.when(c.isNull() | (c == F.lit("")), F.lit(0).cast("bigint"))
        .otherwise(_to_bigint(joined, _UNSIGNED_NUMBER))
    )


def house_number_strict(c) -> Column:
    """The older house-number rule: only digits and hyphens, at least one digit.

    Blanks, white space, signs and letters all give NULL.
    """
    c = _col(c)
    joined = F.regexp_replace(c, "-", "")
    return F.when(c.rlike(r"^[0-9\-]*[0-9][0-9\-]*\z"), _to_bigint(joined, _DIGITS))


def range_bound(c) -> Column:
    """Segment house-number bound: each '-' is removed with one '0' after it.

    Blank or NULL is 0. This aligns bounds like '215-001' with house numbers
    like '215-01' (both 21501).
    """
    c = _col(c)
    joined = F.regexp_replace(c, "-0?", "")
    return (
        F.when(c.isNull() | (c == F.lit("")), F.lit(0).cast("bigint"))
        .otherwise(_to_bigint(joined, _UNSIGNED_NUMBER))
    )


def numeric_id(c) -> Column:
    """Integer value of a plain unsigned id (ASCII digits only), else NULL."""
    return _to_bigint(_col(c), _DIGITS)


def borough_int(c) -> Column:
    """Integer borough of an all-digit borough field, else NULL."""
    return _to_bigint(_col(c), _DIGITS).try_cast("int")


def street_key(c) -> Column:
    """Street name in lower case; nothing is trimmed and NULL stays NULL."""
    return F.lower(_col(c))
