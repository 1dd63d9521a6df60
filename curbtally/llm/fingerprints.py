"""MinHash fingerprints of documents, their likeness, and near pairs by banded signatures.

A text's distinct five-word shingles are hashed by 128 universal hash permutations in vectorised numpy.
The fingerprint holds 8 bits of each minimum, as hexadecimal text. The likeness of two fingerprints is
the share of equal values, corrected for equal bytes by chance, and estimates the Jaccard similarity.

`near_pairs` joins bands of fingerprints in Spark, linking every document of a band's bucket to the
smallest id there, and verifies the Jaccard similarity of each such pair on the full shingle sets.

Null and empty texts have no shingles and share one fingerprint. Equal texts have equal fingerprints.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from curbtally.llm.frames import parts_of, with_arrow_columns, written
from curbtally.llm.shingles import MinHasher, mix, shingle_hashes, text_slices

PERMUTATIONS = 128
BAND_VALUES = 4

_hasher = MinHasher(PERMUTATIONS, seed=5)


def fingerprint_bytes(texts: pa.Array) -> np.ndarray:
    """One row of `PERMUTATIONS` bytes per text."""
    rows = [np.zeros((0, PERMUTATIONS), np.uint8)]
    for _, data, offsets in text_slices(texts):
        minima = _hasher(*shingle_hashes(data, offsets))
        rows.append((mix(minima.astype(np.uint64) + np.uint64(1)) >> np.uint64(32)).astype(np.uint8))
    return np.concatenate(rows)


def _hex(rows: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes().hex() for row in rows], pa.string())


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity of rows of fingerprints, 0 to 1."""
    return np.clip(((a == b).mean(axis=1) - 1 / 256) / (1 - 1 / 256), 0.0, 1.0)


def _shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    for _, data, offsets in text_slices(texts):
        hashes, ends = shingle_hashes(data, offsets)
        yield from (np.unique(hashes[start:end]) for start, end in zip(ends[:-1], ends[1:], strict=True))


def _jaccard(one: np.ndarray, other: np.ndarray, wordless: float) -> float:
    """The exact similarity of two shingle sets; `wordless` if both are empty."""
    common = len(np.intersect1d(one, other, assume_unique=True))
    return common / (len(one) + len(other) - common) if len(one) or len(other) else wordless


def with_fingerprints(df: DataFrame, text: str = "text", fingerprint: str = "fingerprint") -> DataFrame:
    """`df` with the fingerprint of every whole text."""
    return with_arrow_columns(df, text, {fingerprint: T.StringType()}, lambda part: {fingerprint: _hex(fingerprint_bytes(part.column(text)))})


def near_pairs(df: DataFrame, doc_id: str = "doc_id", text: str = "text", similarity: float = 0.8) -> DataFrame:
    """`doc_id`, `near_id` (smaller) and `jaccard` of documents and bucket heads that are at least this similar.

    A document shares a band with its head with high probability from 80 % on. Every group of near copies
    is tied to its head, so its pairs are as many as its documents, not their square.
    """
    documents = df.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).where("doc_id is not null")
    prints = with_fingerprints(documents).drop("text")
    width = 2 * BAND_VALUES
    bands = F.array(*(F.xxhash64(F.lit(at), F.substring("fingerprint", at + 1, width)) for at in range(0, 2 * PERMUTATIONS, width)))
    keyed = written(prints.select("doc_id", F.explode(bands).alias("band")), "fingerprint-bands")
    heads = keyed.groupBy("band").agg(F.min("doc_id").alias("near_id"))
    pairs = keyed.join(heads, "band").where("near_id < doc_id").select("doc_id", "near_id").distinct()
    texts = documents.select(F.col("doc_id").alias("near_id"), F.col("text").alias("near_text"))
    both = pairs.join(documents, "doc_id").join(texts, "near_id")

    def compare(part: pa.RecordBatch) -> dict[str, pa.Array]:
        pairs = zip(_shingle_sets(part.column("text")), _shingle_sets(part.column("near_text")), strict=True)
        return {"jaccard": pa.array([_jaccard(one, other, wordless=0.0) for one, other in pairs], pa.float64())}

    return with_arrow_columns(both, "text", {"jaccard": T.DoubleType()}, compare).where(F.col("jaccard") >= similarity).select("doc_id", "near_id", "jaccard")


EDIT_COLUMNS = {
    "n_chars": T.LongType(), "edited_sha256": T.StringType(), "fingerprint": T.StringType(),
    "edited_fingerprint": T.StringType(), "near_edited": T.DoubleType(), "near_next": T.DoubleType(),
    "jaccard_edited": T.DoubleType(), "jaccard_next": T.DoubleType(),
}


def _edited(texts: list[str]) -> dict[str, pa.Array]:
    """The columns of `EDIT_COLUMNS` for all texts but the last, each edited with the text after it."""
    cuts = [len(text) - len(text) // 3 for text in texts]
    edited = [text[:cut] + after[: len(text) - cut] for text, after, cut in zip(texts, texts[1:], cuts, strict=False)]
    whole, altered = pa.array(texts, pa.large_string()), pa.array(edited, pa.large_string())
    own, changed, sets = fingerprint_bytes(whole), fingerprint_bytes(altered), list(_shingle_sets(whole))
    return {
        "n_chars": pa.array(map(len, texts[:-1]), pa.int64()),
        "edited_sha256": pa.array([hashlib.sha256(text.encode()).hexdigest() for text in edited], pa.string()),
        "fingerprint": _hex(own[:-1]),
        "edited_fingerprint": _hex(changed),
        "near_edited": pa.array(likeness(own[:-1], changed)),
        "near_next": pa.array(likeness(own[:-1], own[1:])),
        "jaccard_edited": pa.array([_jaccard(one, other, wordless=1.0) for one, other in zip(sets, _shingle_sets(altered), strict=False)], pa.float64()),
        "jaccard_next": pa.array([_jaccard(one, other, wordless=1.0) for one, other in pairwise(sets)], pa.float64()),
    }


def _edited_pairs(part: pa.RecordBatch) -> dict[str, pa.Array]:
    """The same columns for rows that bring the text after theirs as `next_text`."""
    made = [_edited([row["text"], row["next_text"]]) for row in part.to_pylist()]
    return {name: pa.concat_arrays([one[name] for one in made]) for name in EDIT_COLUMNS}


def edit_sensitivity(df: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """How fingerprints react when the last third of each text is replaced by the start of the next document's.

    The next document is the one with the next smaller id; the largest follows the smallest. Texts are sorted
    into ranges by one shuffle, and each task walks its range in order. Only the last document of a range
    lacks its successor. `near_*` are estimates from fingerprints, `jaccard_*` the exact values on the shingle sets.
    The first and last texts of the ranges, two per partition, are matched afterwards.
    Documents that share an id are ordered by a hash of their text, then by the text. Ranges are drawn from ids and
    hashes alone, so the driver sees no text.
    """
    ranged = df.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    order = [F.desc("doc_id"), F.xxhash64("text").desc()]
    ranged = ranged.repartitionByRange(*order).sortWithinPartitions(*order, F.desc("text"))
    schema = T.StructType([T.StructField("doc_id", df.schema[doc_id].dataType), *(T.StructField(name, kind) for name, kind in EDIT_COLUMNS.items()), T.StructField("edge_text", T.StringType())])
    id_type = to_arrow_type(df.schema[doc_id].dataType)

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, first = [], [], True
        for part in parts_of(batches, "text"):
            ids += part.column("doc_id").to_pylist()
            texts += part.column("text").to_pylist()
            if len(ids) > 1:
                made = _edited(texts)
                edges = pa.array([texts[0] if first else None, *[None] * (len(ids) - 2)], pa.string())
                yield pa.RecordBatch.from_arrays([pa.array(ids[:-1], id_type), *made.values(), edges], names=schema.names)
                ids, texts, first = ids[-1:], texts[-1:], False
        if ids:
            nothing = [pa.nulls(1, to_arrow_type(kind)) for kind in EDIT_COLUMNS.values()]
            yield pa.RecordBatch.from_arrays([pa.array(ids, id_type), *nothing, pa.array(texts, pa.string())], names=schema.names)

    walked = written(ranged.mapInArrow(walk, schema), "edited-fingerprints")
    edges = walked.where("edge_text is not null").select("doc_id", F.col("edge_text").alias("text"), F.col("n_chars").isNull().alias("open"))
    in_order = Window.orderBy(*order, F.desc("text"), "open")
    whole = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    open_ends = edges.withColumn("next_text", F.coalesce(F.lead("text").over(in_order), F.first("text").over(whole))).where("open")
    closed = with_arrow_columns(open_ends.select("doc_id", "text", "next_text"), "text", EDIT_COLUMNS, _edited_pairs)
    columns = ["doc_id", *EDIT_COLUMNS]
    return walked.where("n_chars is not null").select(*columns).union(closed.select(*columns))
