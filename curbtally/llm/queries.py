"""One query per corpus operator: each applies it to the whole documents table of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbtally.llm.alignment import TokenPair, align_tokens
from curbtally.llm.byte_bpe import SharedBpe, encode_texts
from curbtally.llm.fingerprints import edit_sensitivity
from curbtally.llm.frames import read_documents, written
from curbtally.llm.language_id import fit_languages, with_languages
from curbtally.llm.mixing import mix_sources
from curbtally.llm.near_duplicates import near_duplicate_groups
from curbtally.llm.personal_data import personal_data
from curbtally.llm.quality_rules import judge_quality
from curbtally.llm.repeated_passages import without_repeats
from curbtally.llm.secret_scan import dismissal_limit, with_secrets
from curbtally.llm.spans import as_text
from curbtally.llm.token_rollups import commit_batch, current_totals, signed
from curbtally.llm.warc import archive_records, page_number, read_warc, write_warc
from curbtally.session import fresh_path

RANK_FILE = "byte_bpe_50k.tiktoken"
ALIGNED_FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model")


def default_rank_file() -> str:
    """The rank file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def token_round_trip(spark: SparkSession, folder: str, rank_file: str | None = None) -> DataFrame:
    """Token count of every text, with digests of its ids and of the bytes they decode to."""
    bpe = SharedBpe(spark, rank_file or default_rank_file())
    encoded = encode_texts(read_documents(spark, folder).select("doc_id", "text"), bpe, decoded="decoded")
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics and verdict of every document under the quality rules."""
    return judge_quality(read_documents(spark, folder))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of all sources by weight takes."""
    return mix_sources(read_documents(spark, folder)).drop("source")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts of the known kinds, their digest, and all spans."""
    documents = read_documents(spark, folder).select("doc_id", "text")
    found = with_secrets(documents, dismissal_limit(documents)).select("doc_id", "secrets")
    known = F.filter("secrets", lambda one: one["kind"] != "random")
    count = lambda kind: F.size(F.filter("secrets", lambda one: one["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(as_text(known), 256).alias("base_sha256"), as_text(F.col("secrets")).alias("spans"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document and whether it is the one to keep."""
    return near_duplicate_groups(read_documents(spark, folder))


def fingerprint_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document before and after a third of it is replaced, and how alike they are."""
    return edit_sensitivity(read_documents(spark, folder))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of them; `held_out` marks the others."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    documents = read_documents(spark, folder).withColumn("held_out", held_out)
    model = fit_languages(documents.where(~F.col("held_out")))
    return with_languages(documents.select("doc_id", "held_out", "text"), model).drop("text", "lang_spans")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages of 400 bytes or more that occur twice in the corpus."""
    kept = without_repeats(read_documents(spark, folder))
    return kept.withColumn("kept_sha256", F.sha2("kept_bytes", 256)).drop("kept_bytes")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts by kind, their digest, and all spans with disclosing terms."""
    found = personal_data(read_documents(spark, folder))
    count = lambda kind: F.size(F.filter("entities", lambda one: one["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, ("email", "ip", "card", "phone")), F.sha2(as_text(F.col("entities")), 256).alias("base_sha256"), as_text(F.col("spans")).alias("spans"))


def token_totals(spark: SparkSession, folder: str, rank_file: str | None = None) -> DataFrame:
    """Documents and tokens per source, language and tokenizer, after documents labelled toxic were taken down.

    All documents enter in one batch; the takedown is a second batch of deletions.
    """
    path = rank_file or default_rank_file()
    documents = read_documents(spark, folder).select("doc_id", "source", "lang", "text")
    tokenizer = F.lit(os.path.basename(path).split(".")[0])
    encoded = encode_texts(documents, SharedBpe(spark, path))
    counts = written(encoded.select("doc_id", "source", "lang", tokenizer.alias("tokenizer"), F.size("token_ids").cast("long").alias("n_tokens")), "token-counts")
    toxic = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet").where("toxic = 1").select("doc_id")
    state = fresh_path(spark, "token-rollup")
    commit_batch(spark, state, "documents", signed(counts, 1))
    commit_batch(spark, state, "takedown", signed(counts.join(toxic, "doc_id", "left_semi"), -1))
    return current_totals(spark, state)


def token_alignment(spark: SparkSession, folder: str, a_file: str | None = None, b_file: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers line up in every text, and how common their pairs are in the corpus."""
    a_default, b_default = (os.path.join(os.environ.get("TOKENIZER_DIR", ""), name) for name in ALIGNED_FILES)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned = align_tokens(read_documents(spark, folder), TokenPair(spark, a_file or a_default, b_file or b_default), kept_groups=digest)
    return aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256"))


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to web archives and read back: size and digest of each payload, and which page holds it."""
    pages = spark.read.parquet(f"{folder.rstrip('/')}/pages.parquet")
    archive = fresh_path(spark, "page-archive")
    write_warc(archive_records(pages), archive)
    records = read_warc(spark, archive, payload=False).where(F.col("type").isin("response", "revisit"))
    return records.select(
        page_number("record_id").alias("page_id"),
        "payload_bytes",
        F.substring_index("payload_digest", ":", -1).alias("payload_digest"),
        F.col("type").alias("record_type"),
        page_number("refers_to").alias("refers_to"),
    )
