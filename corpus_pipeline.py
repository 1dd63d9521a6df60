"""From raw documents to token ids: the stages that prepare a training corpus.

Each stage takes what the one before it kept, as written Parquet, so a lost executor or a stopped run
repeats one stage at most. Run it with

    run(spark, folder)

where `folder` holds `documents.parquet`. An empty table passes all stages and stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbtally.llm.byte_bpe import SharedBpe, encode_texts
from curbtally.llm.frames import read_documents, written
from curbtally.llm.mixing import draw_mix
from curbtally.llm.near_duplicates import drop_near_duplicates
from curbtally.llm.quality_rules import keep_good
from curbtally.llm.queries import default_rank_file
from curbtally.llm.secret_scan import redact_secrets


def _with_length(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject. Null and empty texts go; repeated rows share their verdict."""
    return keep_good(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, the one with the smallest id. Texts without words are no duplicates."""
    return drop_near_duplicates(docs)


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts by their kind. Null texts stay null, and no row goes."""
    return _with_length(redact_secrets(docs))


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources have their target weights. A null source is one of its own; texts without words go."""
    return _with_length(draw_mix(docs))


def byte_bpe(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text, and whether they decode to exactly that text. A null text has no ids; repeated rows have equal ones."""
    decoded = encode_texts(docs.select("doc_id", "source", "lang", "text"), SharedBpe(spark, default_rank_file()), decoded="decoded")
    exact = F.col("decoded") == F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return decoded.select("doc_id", "source", "lang", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids", exact.alias("exact"))


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicates", near_dedup),
    ("secret scan", secret_scan),
    ("source mix", source_mix),
    ("byte-level BPE", byte_bpe),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The result of all stages for the documents of a folder."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), "corpus-stage")
    return docs
