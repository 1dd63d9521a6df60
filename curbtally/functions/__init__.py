"""Column expressions that parse the raw text fields.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and never move a row into Python.
"""

from curbtally.functions.parsing import (
    borough_code,
    borough_int,
    clock_hour,
    clock_minutes,
    fiscal_year,
    house_number,
    house_number_strict,
    issue_date,
    issue_year,
    numeric_id,
    range_bound,
    street_key,
)
from curbtally.functions.csv import csv_fields, unquote_csv_field

__all__ = [
    "borough_code",
    "borough_int",
    "clock_hour",
    "clock_minutes",
    "csv_fields",
    "fiscal_year",
    "house_number",
    "house_number_strict",
    "issue_date",
    "issue_year",
    "numeric_id",
    "range_bound",
    "street_key",
    "unquote_csv_field",
]
