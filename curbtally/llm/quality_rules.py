"""Quality rules: fixed limits first, then robust multivariate outliers per language and source.

Every document gets text statistics, computed by SQL functions inside one row. Documents with too few
words or too much repetition fail outright. For the others the statistics are turned into a vector of
rates, and the minimum-covariance-determinant (MCD) estimate of its centre and scatter is fitted for
each language and source: starting from medians, concentration steps keep the share of documents
that lie closest and refit mean and covariance on them, which never raises the determinant. A
document far from the centre by Mahalanobis distance is rejected.

Each concentration step reads the narrow table of vectors once. It sums counts and moments per group
and distance bin, combined map-side, so a source that holds a third of all documents leaves every task
as a few hundred rows. Vectors are whole numbers (thousandths), so sums are exact and repeated runs agree.

Null and empty texts have no words and fail the fixed limits. Null languages and sources form groups
of their own. Groups with fewer than `min_group` documents are judged by their language's estimate,
and languages with fewer by that of all documents. Repeated rows are judged alike.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbtally.llm.frames import BREAKS, written
from curbtally.llm.spans import let

WINDOW_WORDS = 8
SIGNS = "[#*$%&|<>]"
#: Vector of rates; each is a whole number of thousandths.
RATES = ("word_length", "symbols", "marks", "capitals", "copied_lines", "repeats", "echoes")
#: Least standard deviation of each rate, so that a rate that is nearly always 0 doesn't reject its first exception.
LEAST_DEVIATION = (60, 50, 60, 50, 100, 100, 50)


def repeated_words(words: Column) -> Column:
    """Words that lie in an 8-word window found twice or more in the array, the first find included."""
    windows = F.transform(F.sequence(F.lit(1), F.size(words) - (WINDOW_WORDS - 1)), lambda at: F.xxhash64(F.slice(words, at, WINDOW_WORDS)))

    def covered(starts: Column) -> Column:
        return F.aggregate(
            F.transform(starts, lambda start, k: F.least(F.lit(WINDOW_WORDS), F.coalesce(F.get(starts, k + 1) - start, F.lit(WINDOW_WORDS)))),
            F.lit(0),
            lambda total, new: total + new,
        )

    def twice(found: Column) -> Column:
        placed = F.sort_array(F.transform(found, lambda code, at: F.struct(code.alias("code"), at.alias("at"))))
        return let(
            placed,
            lambda all_: F.sort_array(
                F.transform(
                    F.filter(
                        F.transform(all_, lambda one, k: F.struct(one["at"].alias("at"), ((F.get(all_, k - 1)["code"] == one["code"]) | (F.get(all_, k + 1)["code"] == one["code"])).alias("again"))),
                        lambda one: one["again"],
                    ),
                    lambda one: one["at"],
                )
            ),
        )

    return F.when(F.size(words) <= WINDOW_WORDS, F.lit(0)).otherwise(
        let(windows, lambda found: F.when(F.size(F.array_distinct(found)) == F.size(found), F.lit(0)).otherwise(let(twice(found), covered)))
    )


def with_text_statistics(df: DataFrame, text: str = "text") -> DataFrame:
    """`df` with one struct column `statistics` of whole-text counts (long)."""
    value = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(value, "\n"), lambda line: line.rlike(f"[^{BREAKS}]"))
    words = F.array_remove(F.split(value, f"[{BREAKS}]+"), "")
    counts = {
        "n_words": lambda found: F.size(found),
        "word_chars": lambda found: F.length(value) - F.regexp_count(value, F.lit(f"[{BREAKS}]")),
        "n_symbols": lambda found: F.regexp_count(value, F.lit(SIGNS)),
        "n_dup_lines": lambda found: let(lines, lambda kept: F.size(kept) - F.size(F.array_distinct(kept))),
        "n_repeat_words": repeated_words,
        "n_echoes": lambda found: F.size(F.filter(found, lambda word, at: word == F.get(found, at - 1))),
        "n_marks": lambda found: F.regexp_count(value, F.lit("[!-/:-@\\[-`{-~]")),
        "n_capitals": lambda found: F.regexp_count(value, F.lit("\\p{Lu}")),
    }
    return df.withColumn("statistics", let(words, lambda found: F.struct(*(count(found).cast("long").alias(name) for name, count in counts.items()))))


def rates(statistics: Column) -> list[Column]:
    """The transformed vector: logarithm of the mean word length, and square roots of shares, damped for short texts."""
    words = statistics["n_words"] + F.lit(20)
    share = lambda name: F.sqrt(statistics[name] / words)
    vector = (
        F.log((statistics["word_chars"] + F.lit(100)) / words),
        share("n_symbols"),
        share("n_marks"),
        share("n_capitals"),
        F.sqrt(F.lit(10) * statistics["n_dup_lines"] / words),
        share("n_repeat_words"),
        share("n_echoes"),
    )
    return [F.round(1000 * rate).cast("long").alias(name) for name, rate in zip(RATES, vector, strict=True)]


def _cholesky(moments: DataFrame, keys: list[str]) -> DataFrame:
    """Means and lower Cholesky factor per group from counts `n`, sums `s_i` and products `q_i_j`, all as columns."""
    size = len(RATES)
    out = moments.select(
        *keys,
        *((F.col(f"s_{i}") / F.col("n")).alias(f"m_{i}") for i in range(size)),
        *((F.col(f"q_{i}_{j}") / F.col("n") - F.col(f"s_{i}") / F.col("n") * (F.col(f"s_{j}") / F.col("n"))).alias(f"c_{i}_{j}") for i in range(size) for j in range(i + 1)),
    )
    for j in range(size):
        done = lambda i, j=j: reduce(lambda total, k: total - F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}"), range(j), F.col(f"c_{i}_{j}"))
        out = out.withColumn(f"l_{j}_{j}", F.sqrt(F.greatest(done(j), F.lit(0.0)) + F.lit(float(LEAST_DEVIATION[j] ** 2))))
        out = out.withColumns({f"l_{i}_{j}": done(i) / F.col(f"l_{j}_{j}") for i in range(j + 1, size)})
    return out.select(*keys, *(f"m_{i}" for i in range(size)), *(f"l_{i}_{j}" for i in range(size) for j in range(i + 1)))


def _with_distance(vectors: DataFrame, fitted: DataFrame, keys: list[str]) -> DataFrame:
    """`vectors` with the squared Mahalanobis distance to their group's centre, by forward substitution."""
    same = reduce(lambda a, b: a & b, (vectors[key].eqNullSafe(fitted[key]) for key in keys))
    out = vectors.join(fitted, same, "left").select(*(vectors[name] for name in vectors.columns), *(fitted[name] for name in fitted.columns if name not in keys))
    for i, rate in enumerate(RATES):
        rest = reduce(lambda total, k: total - F.col(f"l_{i}_{k}") * F.col(f"y_{k}"), range(i), F.col(rate) - F.col(f"m_{i}"))
        out = out.withColumn(f"y_{i}", rest / F.col(f"l_{i}_{i}"))
    distance = reduce(lambda a, b: a + b, (F.col(f"y_{i}") * F.col(f"y_{i}") for i in range(len(RATES))))
    return out.select(*vectors.columns, distance.alias("distance"))


def fit_mcd(vectors: DataFrame, keys: list[str], share: float = 0.75, steps: int = 4) -> DataFrame:
    """Centre and Cholesky factor of the scatter per group: the MCD estimate over `share` of its rows.

    Distances are sorted into bins of a twentieth of their logarithm, so that one grouped sum per step
    gives both the cut at `share` and the moments within it.
    """
    size = len(RATES)
    start = vectors.groupBy(*keys).agg(*(F.median(rate).alias(f"m_{i}") for i, rate in enumerate(RATES)))
    fitted = start.select("*", *(F.lit(1000.0 if i == j else 0.0).alias(f"l_{i}_{j}") for i in range(size) for j in range(i + 1)))
    sums = [f"s_{i}" for i in range(size)] + [f"q_{i}_{j}" for i in range(size) for j in range(i + 1)]
    for _ in range(steps):
        fitted = written(fitted, "mcd")
        bins = (
            _with_distance(vectors, fitted, keys)
            .groupBy(*keys, F.floor(20 * F.log1p(1000 * F.col("distance"))).alias("bin"))
            .agg(
                F.count("*").alias("n"),
                *(F.sum(rate).alias(f"s_{i}") for i, rate in enumerate(RATES)),
                *(F.sum(F.col(RATES[i]) * F.col(RATES[j])).alias(f"q_{i}_{j}") for i in range(size) for j in range(i + 1)),
            )
        )
        group = Window.partitionBy(*keys)
        before = F.sum("n").over(group.orderBy("bin")) - F.col("n")
        kept = bins.withColumn("before", before).withColumn("all", F.sum("n").over(group)).where(F.col("before") < share * F.col("all"))
        fitted = _cholesky(kept.groupBy(*keys).agg(F.sum("n").alias("n"), *(F.sum(name).alias(name) for name in sums)), keys)
    return written(fitted, "mcd")


def judge_quality(
    df: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang", source: str = "source", min_group: int = 200, max_distance: float = 60.0
) -> DataFrame:
    """One row per document: its id, the statistics, `base_failed`, `distance` (squared, null if it failed) and `kept`."""
    found = with_text_statistics(df.select(F.col(doc_id).alias("doc_id"), F.col(lang).alias("lang"), F.col(source).alias("source"), F.col(text).alias("text")))
    counts = F.col("statistics")
    failed = (counts["n_words"] < 20) | (100 * counts["n_repeat_words"] > 30 * counts["n_words"])
    judged = written(found.select("doc_id", "lang", "source", "statistics", failed.alias("base_failed"), *rates(counts)), "text-statistics")

    passed = judged.where(~F.col("base_failed"))
    sizes = written(passed.groupBy("lang", "source").agg(F.count("*").alias("n")).withColumn("n_lang", F.sum("n").over(Window.partitionBy("lang"))), "group-sizes")
    own_source, own_lang = F.col("n") >= min_group, F.col("n_lang") >= min_group
    groups = sizes.select(
        F.col("lang").alias("of_lang"),
        F.col("source").alias("of_source"),
        F.when(own_source, 2).when(own_lang, 1).otherwise(0).alias("level"),
        F.when(own_lang | own_source, F.col("lang")).alias("fit_lang"),
        F.when(own_source, F.col("source")).alias("fit_source"),
    )
    keys = ["level", "fit_lang", "fit_source"]
    placed = passed.join(groups, passed["lang"].eqNullSafe(groups["of_lang"]) & passed["source"].eqNullSafe(groups["of_source"])).drop("of_lang", "of_source")
    wide = placed.select("doc_id", "statistics", *RATES, *keys)
    # Pooled estimates use every document of the language, or of the table, not only those of small sources.
    levels = F.explode(F.array(
        F.struct(F.lit(2).alias("level"), F.col("lang").alias("fit_lang"), F.col("source").alias("fit_source")),
        F.struct(F.lit(1).alias("level"), F.col("lang").alias("fit_lang"), F.lit(None).cast("string").alias("fit_source")),
        F.struct(F.lit(0).alias("level"), F.lit(None).cast("string").alias("fit_lang"), F.lit(None).cast("string").alias("fit_source")),
    ))
    fitted = fit_mcd(passed.select(*RATES, levels.alias("at")).select(*RATES, "at.*"), keys)
    distances = _with_distance(wide, fitted, keys).select("doc_id", "statistics", F.lit(False).alias("base_failed"), "distance")
    rest = judged.where("base_failed").select("doc_id", "statistics", "base_failed", F.lit(None).cast("double").alias("distance"))
    kept = F.coalesce(F.col("distance") <= max_distance, F.lit(False))
    return distances.unionByName(rest).select("doc_id", "statistics.*", "base_failed", "distance", kept.alias("kept"))


def keep_good(df: DataFrame, doc_id: str = "doc_id", **settings) -> DataFrame:
    """`df` without the documents that the quality rules reject."""
    rejected = judge_quality(df, doc_id, **settings).where("not kept").select(F.col("doc_id").alias("rejected_id"))
    rejected = written(rejected, "rejected-ids")
    return df.join(rejected, df[doc_id].eqNullSafe(rejected["rejected_id"]), "left_anti")
