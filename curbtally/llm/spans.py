"""Positions of regular-expression matches inside a text, as SQL expressions.

A span is a struct of `start`, `end` (code points, end exclusive) and `found` (the matched text).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "array<struct<start:int,end:int,found:string>>"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of a value that is computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def find_spans(text: Column, pattern: str | Column, kept: Callable[[Column], Column] | None = None) -> Column:
    """All leftmost matches that don't overlap, then only those for which `kept(match)` holds.

    Matches and the pieces between them come from the same pattern, so their lengths add up to positions.
    """
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.transform(F.split(text, F.lit(pattern), -1), F.length)

    def placed(found: Column, between: Column) -> Column:
        def add(spans: Column, pair: Column) -> Column:
            start = F.coalesce(F.get(spans, F.size(spans) - 1)["end"], F.lit(0)) + pair["gap"]
            return F.concat(spans, F.array(F.struct(start.alias("start"), (start + F.length(pair["found"])).alias("end"), pair["found"].alias("found"))))

        pairs = F.transform(found, lambda one, at: F.struct(one.alias("found"), F.get(between, at).alias("gap")))
        return F.aggregate(pairs, F.array().cast(SPAN), add)

    spans = let(matches, lambda found: let(gaps, lambda between: placed(found, between)))
    if kept is not None:
        spans = F.filter(spans, lambda span: kept(span["found"]))
    return F.when(F.rlike(text, F.lit(pattern)), spans).otherwise(F.array().cast(SPAN))


def labelled(spans_by_kind: dict[str, Column], kind_first: bool = False) -> Column:
    """One sorted array of `start`, `end` and `kind`: by start and then kind in the given order, or the reverse."""
    parts = [_ordered(spans, place, kind, kind_first) for place, (kind, spans) in enumerate(spans_by_kind.items())]
    return F.transform(F.sort_array(F.concat(*parts)), lambda one: F.struct(one["start"].alias("start"), one["end"].alias("end"), one["kind"].alias("kind")))


def _ordered(spans: Column, place: int, kind: str, kind_first: bool) -> Column:
    def one(span: Column) -> Column:
        keys = [span["start"].alias("start"), F.lit(place).alias("place")]
        return F.struct(*(reversed(keys) if kind_first else keys), span["end"].alias("end"), F.lit(kind).alias("kind"))

    return F.transform(spans, one)


def as_text(spans: Column) -> Column:
    """`kind:start:end` of every span, joined by commas."""
    return F.array_join(F.transform(spans, lambda one: F.concat_ws(":", one["kind"], one["start"].cast("string"), one["end"].cast("string"))), ",")


def replaced(text: Column, spans: Column) -> Column:
    """The text with every span (sorted by start; they may overlap) replaced by its kind in brackets."""

    def add(done: Column, span: Column) -> Column:
        fresh = span["start"] >= done["at"]
        between = F.substring(text, done["at"] + 1, span["start"] - done["at"])
        return F.struct(
            F.when(fresh, F.concat(done["text"], between, F.lit("["), span["kind"], F.lit("]"))).otherwise(done["text"]).alias("text"),
            F.greatest(done["at"], span["end"]).alias("at"),
        )

    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))
    whole = F.aggregate(spans, start, add, lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, whole).otherwise(text)
