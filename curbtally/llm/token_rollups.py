"""Token totals by source, language and tokenizer version, kept current by signed changes.

Totals are never recounted. A batch of changes adds what documents bring (+1) and takes away what they
brought before (-1), so an insert is one signed row, a deletion one, and a revised count two. A batch is
summed to one row per group, combined map-side, before it is written.

State is a folder. Each batch has a folder named after it, with one table per attempt; an attempt counts only
once its commit marker is there, and only one per batch counts. So a batch that is sent again, or was stopped
halfway, changes nothing twice. Once many batches are open, a snapshot sums them with the snapshot before.
Totals are the latest snapshot and the batches after it, however many there were. Nothing is deleted.

Null sources and languages are groups of their own, null counts add 0 tokens, and groups without
documents are left out. Empty batches commit too.
"""

from __future__ import annotations

import uuid
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbtally.sources.sinks import commit_table, committed_tables, subfolders

GROUP = ("source", "lang", "tokenizer")
TOTALS = "source string, lang string, tokenizer string, n_documents long, n_tokens long"


def signed(counts: DataFrame, sign: int) -> DataFrame:
    """Counted documents (`source`, `lang`, `tokenizer`, `n_tokens`) as inserts (1) or deletions (-1)."""
    return counts.select(*GROUP, "n_tokens", F.lit(sign).alias("sign"))


def revised(before: DataFrame, after: DataFrame) -> DataFrame:
    """The changes that turn one set of counts of the same documents into another."""
    return signed(before, -1).union(signed(after, 1))


def _batch_folder(state: str, batch: str) -> str:
    return f"{state}/batches/batch={quote(batch, safe='')}"


def _snapshot(spark: SparkSession, state: str) -> tuple[list[str], set[str]]:
    """The table of the latest snapshot, if any, and the folder names of the batches in it."""
    # Names start with the number of batches, so the last one covers the most.
    latest = committed_tables(spark, f"{state}/snapshots")[-1:]
    covered = {row["folder"] for path in latest for row in spark.read.parquet(f"{path}/batches").collect()}  # one name per batch
    return [f"{path}/totals" for path in latest], covered


def _open_batches(spark: SparkSession, state: str, covered: set[str]) -> dict[str, str]:
    """The folder names of committed batches outside the snapshot, each with the table of the attempt that counts."""
    folders = {path.rsplit("/", 1)[1]: path for path in subfolders(spark, f"{state}/batches")}
    attempts = {name: committed_tables(spark, path) for name, path in folders.items() if name not in covered}
    return {name: tables[0] for name, tables in attempts.items() if tables}


def _sums(spark: SparkSession, tables: list[str]) -> DataFrame:
    parts = spark.read.schema(TOTALS).parquet(*tables) if tables else spark.createDataFrame([], TOTALS)
    sums = parts.groupBy(*GROUP).agg(F.sum("n_documents").alias("n_documents"), F.sum("n_tokens").alias("n_tokens"))
    return sums.where("n_documents != 0 or n_tokens != 0")


def commit_batch(spark: SparkSession, state: str, batch: str, changes: DataFrame, compact_after: int = 50) -> bool:
    """Add a batch of signed changes to the state; False if a batch of this name is already in it.

    When more than `compact_after` batches are open, a snapshot is written.
    """
    folder = _batch_folder(state, batch)
    if committed_tables(spark, folder):
        return False
    tokens = F.sum(F.col("sign") * F.coalesce("n_tokens", F.lit(0)))
    deltas = changes.groupBy(*GROUP).agg(F.sum("sign").cast("long").alias("n_documents"), tokens.cast("long").alias("n_tokens"))
    attempt = f"{folder}/{uuid.uuid4().hex}"
    deltas.write.parquet(attempt)
    commit_table(spark, attempt)
    _, covered = _snapshot(spark, state)
    if len(_open_batches(spark, state, covered)) > compact_after:
        compact(spark, state)
    return True


def compact(spark: SparkSession, state: str) -> None:
    """Write a snapshot of the totals over all batches committed so far."""
    snapshot, covered = _snapshot(spark, state)
    added = _open_batches(spark, state, covered)
    names = sorted(covered | added.keys())
    path = f"{state}/snapshots/{len(names):012d}-{uuid.uuid4().hex}"
    _sums(spark, [*snapshot, *added.values()]).write.parquet(f"{path}/totals")
    spark.createDataFrame([(name,) for name in names], "folder string").coalesce(1).write.parquet(f"{path}/batches")
    commit_table(spark, path)


def current_totals(spark: SparkSession, state: str) -> DataFrame:
    """Documents and tokens of every group over all committed batches."""
    snapshot, covered = _snapshot(spark, state)
    return _sums(spark, [*snapshot, *_open_batches(spark, state, covered).values()])
