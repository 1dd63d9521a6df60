"""Splitting one CSV line into fields with Spark's regular expressions.

A field either starts with a double quote and runs to the matching closing
quote (two quotes inside stand for one, commas are kept), or runs to the next
comma. A backslash is an ordinary character. Fields are never NULL: an empty
field is ''. An empty line has no fields.

Splitting each line on its own keeps text files splittable at any size; a
quoted value that spans lines is not joined.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field and the comma before it; the line is given a leading comma, so
# every match is non-empty and a field after an empty first field is kept.
# Group 1 is the raw field text, quotes included. Quantifiers are possessive:
# a closing quote is never followed by another quote, so nothing needs to be
# given back, and long quoted values cost no backtracking.
_FIELD = r',("(?:[^"]++|"")*+"[^,]*+|[^,]*+)'
# A quoted field: group 1 is the text between the quotes, group 2 any text
# after the closing quote.
_QUOTED = r'^"((?:[^"]++|"")*+)"(.*)$'


def raw_csv_fields(line) -> Column:
    """Raw field texts of a line, quotes still in place.

    Most lines hold no quote, and a plain split at commas is enough for them.
    """
    line = F.col(line) if isinstance(line, str) else line
    return (
        F.when(line == F.lit(""), F.array().cast("array<string>"))
        .when(~line.contains('"'), F.split(line, ",", -1))
        .otherwise(F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), 1))
    )


def unquote_csv_field(raw) -> Column:
    """Value of one raw field: enclosing quotes removed, doubled quotes undone."""
    raw = F.col(raw) if isinstance(raw, str) else raw
    inner = F.concat(
        F.replace(F.regexp_extract(raw, _QUOTED, 1), F.lit('""'), F.lit('"')),
        F.regexp_extract(raw, _QUOTED, 2),
    )
    return F.when(raw.startswith('"') & raw.rlike(_QUOTED), inner).otherwise(raw)


def csv_fields(line) -> Column:
    """All field values of a line, in order."""
    return F.transform(raw_csv_fields(line), unquote_csv_field)


def csv_field(raw_fields: Column, position: int) -> Column:
    """Value of the field at a zero-based position, NULL if the line is shorter."""
    return unquote_csv_field(F.get(raw_fields, position))
