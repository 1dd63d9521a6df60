"""Secrets in texts: known patterns, and strings that pass a battery of randomness tests.

Known patterns are assignments to password-like names, access keys and long hexadecimal strings. Other
long unbroken strings with letters and digits are tested. The encoding is inferred from the characters
used (hexadecimal, base32, letters and digits, base64), and against its alphabet three tests run: a
chi-squared test of uniform characters, a runs test of the alphabet's halves, and the serial correlation
of neighbours. Fisher's rule joins their p-values.

A string is dismissed as ordinary when randomness is rejected. The limit for that is set over all
strings of the corpus by the Benjamini-Hochberg rule with weights by length, because long strings
give the tests more power. So at most the share `false_dismissals` of the dismissed strings is
expected to be random. The counts behind it go through a table of p-value bins of fixed size.

Null and empty texts have no spans. Repeated rows are scanned alike. Without any tested string nothing is dismissed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbtally.llm.frames import free_name
from curbtally.llm.spans import find_spans, labelled, let, replaced

ASSIGNMENT = "(?i:password|passwd|secret|token|api_?key)[\"']?\\x20*[:=]\\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
ACCESS_KEY = "AKIA[A-Z0-9]{12,}+"
HEXADECIMAL = "[0-9a-f]{32,}+"
UNBROKEN = "(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+"

DIGITS, LETTERS = "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Alphabets by what the string consists of, the narrowest first.
ALPHABETS = (
    ("^[0-9a-f]+$", DIGITS + "abcdef"),
    ("^[0-9A-F]+$", DIGITS + "ABCDEF"),
    ("^[A-Z2-7]+$", LETTERS + "234567"),
    ("^[A-Za-z0-9]+$", LETTERS + LETTERS.lower() + DIGITS),
    ("", LETTERS + LETTERS.lower() + DIGITS + "+/"),
)
BINS_PER_UNIT, MOST_BINS = 10, 400


def upper_tail(z: Column) -> Column:
    """Chance that a standard normal value is above `z` (logistic approximation), never quite 0 or 1."""
    bounded = F.greatest(F.lit(-8.0), F.least(F.lit(8.0), z))
    return 1 / (1 + F.exp(1.5976 * bounded + 0.07056 * bounded * bounded * bounded))


def randomness(token: Column) -> Column:
    """Joint p-value of the three tests; small when the string is not random."""
    alphabet = F.coalesce(*(F.when(token.rlike(pattern), F.lit(signs)) for pattern, signs in ALPHABETS))

    def tests(values: Column, letters: Column, size: Column, n: Column) -> Column:
        runs_of_equal = F.transform(F.array_distinct(values), lambda one: F.size(F.filter(values, lambda other: other == one)))
        pairs = F.aggregate(runs_of_equal, F.lit(0.0), lambda total, count: total + count * (count - 1) / 2)
        expected = n * (n - 1) / 2 / size
        uniform = upper_tail((pairs - expected - 0.5) / F.sqrt(expected * (1 - 1 / size)))

        high = F.transform(values, lambda one: one > size / 2)
        ups = F.size(F.filter(high, lambda one: one)).cast("double")
        switches = F.size(F.filter(F.transform(high, lambda one, at: (at > 0) & (one != F.coalesce(F.get(high, at - 1), one))), lambda one: one))
        mean = 2 * ups * (n - ups) / n
        spread = F.sqrt(F.greatest(mean * (mean - 1) / (n - 1), F.lit(0.25)))
        runs = 2 * upper_tail(F.abs(switches - mean) / spread)

        centre, deviation = (size + 1) / 2, (size * size - 1) / 12
        products = F.aggregate(F.transform(values, lambda one, at: F.coalesce((one - centre) * (F.get(values, at - 1) - centre), F.lit(0.0))), F.lit(0.0), lambda total, one: total + one)
        serial = 2 * upper_tail(F.abs(products / deviation / F.sqrt(n - 1)))

        joint = -(F.log(uniform) + F.log(runs) + F.log(serial))
        return F.exp(-joint) * (1 + joint + joint * joint / 2)

    positions = lambda letters: F.transform(F.split(F.translate(token, "-_=", "+/"), ""), lambda sign: F.position(sign, letters).cast("double"))
    return let(alphabet, lambda letters: let(
        F.filter(positions(letters), lambda one: one > 0),
        lambda values: tests(values, letters, F.length(letters).cast("double"), F.size(values).cast("double")),
    ))


def tested_strings(text: Column) -> Column:
    """Long unbroken strings with digits and letters, each with its `surprise`: minus the log of its p-value over its weight."""
    spans = find_spans(text, UNBROKEN, lambda found: found.rlike("[0-9]") & found.rlike("[A-Za-z]"))
    weight = lambda found: F.least(F.length(found), F.lit(80)) / F.lit(40.0)
    return F.transform(spans, lambda span: F.struct(
        span["start"].alias("start"), span["end"].alias("end"), span["found"].alias("found"),
        (-F.log(randomness(span["found"]) / weight(span["found"]))).alias("surprise"),
    ))


def dismissal_limit(df: DataFrame, text: str = "text", false_dismissals: float = 0.01) -> float:
    """The surprise from which strings of this corpus are ordinary; infinite if none is."""
    surprise = F.explode(F.transform(tested_strings(F.coalesce(F.col(text), F.lit(""))), lambda one: one["surprise"]))
    bins = df.select(surprise.alias("surprise")).groupBy(
        F.least(F.lit(MOST_BINS), F.greatest(F.lit(0), F.floor(BINS_PER_UNIT * F.col("surprise")))).alias("bin")
    ).count()
    above = F.sum("count").over(Window.orderBy(F.desc("bin")))
    share = above / F.sum("count").over(Window.partitionBy())
    found = bins.select("bin", share.alias("share")).where(F.exp(-F.col("bin") / BINS_PER_UNIT) <= false_dismissals * F.col("share"))
    least = found.agg(F.min("bin")).first()[0]
    return float("inf") if least is None else least / BINS_PER_UNIT


def with_secrets(df: DataFrame, limit: float, text: str = "text", secrets: str = "secrets") -> DataFrame:
    """`df` with the spans of all secrets of every whole text: `start`, `end` and `kind`, sorted.

    Kinds are `assign`, `access`, `hex` and, from the tests, `random` (only where no known pattern is).
    """
    value = F.coalesce(F.col(text), F.lit(""))
    named = find_spans(value, ASSIGNMENT, lambda found: F.length(F.regexp_extract(found, ASSIGNMENT, 1)) >= 8)
    known = labelled({"assign": named, "access": find_spans(value, ACCESS_KEY), "hex": find_spans(value, HEXADECIMAL)})
    apart = lambda one, spans: ~F.exists(spans, lambda other: (other["start"] < one["end"]) & (one["start"] < other["end"]))
    passed = F.filter(tested_strings(value), lambda one: one["surprise"] < F.lit(limit))
    return df.withColumn(secrets, let(known, lambda spans: _in_order(spans, F.filter(passed, lambda one: apart(one, spans)))))


def _in_order(known: Column, random: Column) -> Column:
    """Known spans, already sorted, and random ones, which start elsewhere, by start."""
    added = F.transform(random, lambda one: F.struct(one["start"].alias("start"), one["end"].alias("end"), F.lit("random").alias("kind")))
    placed = F.transform(F.concat(known, added), lambda one, at: F.struct(one["start"].alias("start"), at.alias("at"), one["end"].alias("end"), one["kind"].alias("kind")))
    return F.when(F.size(added) == 0, known).otherwise(
        F.transform(F.sort_array(placed), lambda one: F.struct(one["start"].alias("start"), one["end"].alias("end"), one["kind"].alias("kind")))
    )


def redact_secrets(df: DataFrame, text: str = "text", false_dismissals: float = 0.01) -> DataFrame:
    """`df` with every secret in its texts replaced by the secret's kind in brackets."""
    spans = free_name(df, "secrets")
    found = with_secrets(df, dismissal_limit(df, text, false_dismissals), text, spans)
    return found.withColumn(text, replaced(F.col(text), F.col(spans))).drop(spans)
