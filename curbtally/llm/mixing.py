"""Mixing sources to target weights, in words.

Every source gets a share of the corpus size by its weight, up to `max_epochs` times its own size;
what a small source can't use is shared out again by weight. Within a source every document gets a
hash-random key. Documents are taken in key order until the source's target is met exactly, whole
epochs first, so the last document may give only its first words.

The order is a distributed prefix sum. Keys are uniform, so equal ranges of keys are equal parts of a
source: sizes are summed inside each range and added to the total of the ranges before it. A source
that holds a third of all documents is many ranges, not one task, and reruns agree because keys depend
on document ids alone (equal ids are told apart by size; fully equal rows are interchangeable).

Null texts have size 0 and are never taken; sources of size 0 have target 0. A null source is a source
of its own, last in order.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curbtally.llm.frames import BREAKS, free_name, word_count, written

WEIGHTS = (1, 2, 3)
#: Rows that one range of keys holds on average.
RANGE_ROWS = 2_000


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_epochs: int = 3) -> DataFrame:
    """`source`, `source_size` and `target` from the size of every (`source`, `source_size`); one row per source.

    Sources fill up in order of how many epochs a unit of weight costs them, so each one's cap depends
    only on the sources before it, and one running sum replaces repeated sharing.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    weighed = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1).cast("double"))
    by_room = Window.orderBy(F.col("room") / F.col("weight"), F.col("source").isNull(), "source")
    everything = Window.partitionBy()
    earlier = by_room.rowsBetween(Window.unboundedPreceding, -1)
    shared = (
        weighed.withColumn("room", F.col("source_size") * F.lit(float(max_epochs)))
        .withColumn("total", F.sum("source_size").over(everything))
        .withColumn("left", F.col("total") - F.coalesce(F.sum("room").over(earlier), F.lit(0.0)))
        .withColumn("left_weight", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0)))
        # The first source with room to spare, and all after it, share what is left at one level.
        .withColumn("level", F.when(F.col("room") / F.col("weight") >= F.col("left") / F.col("left_weight"), F.col("left") / F.col("left_weight")))
        .withColumn("level", F.first("level", ignorenulls=True).over(by_room))
    )
    target = F.coalesce(F.least("room", F.col("weight") * F.col("level")), F.col("room"))
    return shared.select("source", "source_size", target.alias("target"))


def mix_sources(
    df: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source", weights: tuple[int, ...] = WEIGHTS, max_epochs: int = 3, seed: int = 17
) -> DataFrame:
    """`doc_id`, `source`, `size` (words), `source_size`, `target` and `taken` (words, repeats counted) of every row."""
    key = F.xxhash64(F.lit(seed), F.col(doc_id))
    rows = written(df.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), word_count(F.col(text)).alias("size"), key.alias("key")), "mix-sizes")
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    targets = written(source_targets(sizes.drop("n"), weights, max_epochs), "mix-targets")

    most = sizes.agg(F.max("n")).first()[0] or 1
    bits = max(0, math.ceil(math.log2(most / RANGE_ROWS)))
    part = (F.shiftright("key", 64 - bits) if bits else F.lit(0)).cast("long")
    placed = rows.withColumn("part", part)
    within = Window.partitionBy("source", "part").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    summed = placed.withColumn("before", F.coalesce(F.sum("size").over(within), F.lit(0)))
    ranges = placed.groupBy("source", "part").agg(F.sum("size").alias("part_size"))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.select(F.col("source").alias("s"), F.col("part").alias("p"), F.coalesce(F.sum("part_size").over(earlier), F.lit(0)).alias("start"))
    starts = written(starts.join(targets, F.col("s").eqNullSafe(targets["source"])).drop("source"), "mix-ranges")

    joined = summed.join(starts, summed["source"].eqNullSafe(starts["s"]) & (summed["part"] == starts["p"]))
    budget = F.floor("target").cast("long")
    size, whole = F.greatest("source_size", F.lit(1)), F.col("start") + F.col("before")
    last = F.least(F.col("size"), F.greatest(budget % size - whole, F.lit(0)))
    taken = F.floor(budget / size).cast("long") * F.col("size") + last
    return joined.select("doc_id", "source", "size", "source_size", "target", taken.alias("taken"))


def take_words(text: Column, n: Column) -> Column:
    """The text up to the end of its n-th word."""
    pieces = F.split(text, f"(?<=[^{BREAKS}])(?=[{BREAKS}])")
    return F.array_join(F.slice(pieces, 1, n), "")


def draw_mix(df: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source", **settings) -> DataFrame:
    """The mixed corpus: the rows of `df`, repeated once per epoch; the last copy of a cut document is cut at its last word taken.

    `doc_id` must tell the rows apart.
    """
    mixed = mix_sources(df, doc_id, text, source, **settings).where("taken > 0")
    key, copy = free_name(df, "mixed_doc_id"), free_name(df, "words_of_copy")
    words = F.greatest("size", F.lit(1))
    full = F.floor(F.col("taken") / words).cast("int")
    copies = F.array_repeat(F.lit(None).cast(T.IntegerType()), full)
    rest = (F.col("taken") % words).cast("int")
    copies = F.when(rest > 0, F.concat(copies, F.array(rest))).otherwise(copies)
    repeated = mixed.select(F.col("doc_id").alias(key), copies.alias(copy))
    drawn = df.join(repeated, df[doc_id] == repeated[key]).withColumn(copy, F.explode(copy))
    cut = F.when(F.col(copy).isNull(), F.col(text)).otherwise(take_words(F.col(text), F.col(copy)))
    return drawn.withColumn(text, cut).select(*df.columns)
