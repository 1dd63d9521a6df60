"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbtally.llm.frames import shuffled, written


def _edges(df: DataFrame, *pairs: tuple[str, str]) -> DataFrame:
    """One edge (`u`, `v`) for each of the column pairs of every row."""
    edges = F.array(*(F.struct(F.col(one).alias("u"), F.col(other).alias("v")) for one, other in pairs))
    return df.select(F.explode(edges).alias("edge")).select("edge.*")


def _lowest(edges: DataFrame) -> DataFrame:
    """Every edge (`u`, `v`) with the smallest id among `u` and all its `v`.

    The smallest ids are written first: Spark splits hot ids only in joins that shuffle both sides right before.
    """
    lowest = written(edges.groupBy("u").agg(F.min("v").alias("lowest")), "lowest-neighbours")
    return edges.join(shuffled(lowest), "u").withColumn("lowest", F.least("lowest", "u"))


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """`id` and `component` (its smallest reachable id) for every id that a link names.

    Each turn ties all larger neighbours of an id to its smallest neighbour, then all smaller ones. Paths
    shrink to stars in a number of turns that grows with the logarithm of their length. Grouped minima are
    combined map-side and joins split hot ids, so no task holds all links of one id. No table of links is
    broadcast, as links grow with the corpus.
    """
    edges = written(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u > v").distinct(), "components")
    summary = None
    while True:
        large = _lowest(_edges(edges, ("u", "v"), ("v", "u"))).where("v > u").select(F.col("v").alias("u"), F.col("lowest").alias("v"))
        small = _lowest(written(large.distinct(), "larger-neighbours"))
        edges = written(_edges(small, ("v", "lowest"), ("u", "lowest")).where("u > v").distinct(), "components")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == summary:
            break
        summary = now
    roots = edges.select(F.col("v").alias("id")).distinct()
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).union(roots.select("id", F.col("id").alias("component")))
