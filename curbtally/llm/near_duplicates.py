"""Near-duplicate documents by MinHash signatures and a multi-index Hamming join.

A document is the set of its distinct five-word shingles (see `shingles`). Two documents are linked when
their sets have at least 85 % in common, and groups are what links connect.

1. Every set gets a signature of 54 MinHash values, cut to 16 bits each. Equal sets count once from here on.
2. The signature is split into 9 chunks of 6 values. If two signatures differ in at most 17 values, the
   pigeonhole principle leaves a chunk with at most one difference, so every chunk is looked up with each
   of its values left out in turn. No pair within that distance is missed, and at 85 % a linked pair
   without a common key, at any distance, has a chance of about one in a million.
3. In each bucket the smallest id is the hub. Every document is compared with one hub only, so a group of
   near copies costs one comparison per copy and becomes one component at once.
4. Documents of buckets that still hold several components are loose. They are joined on their rarest
   shingles (see `rare_shingles`), which finds every link between them. Long passages that many documents
   share are their most common shingles, so such documents don't meet unless the rest allows a link.
5. All links are confirmed on the full shingle sets. Nothing else decides about a pair.

Documents without words have no shingles and are linked with nothing. Null ids can't be linked; such rows
are kept, with a null component. Rows that share an id are one document with several texts.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curbtally.llm.components import connected_components
from curbtally.llm.frames import shuffled, with_arrow_columns, written
from curbtally.llm.shingles import MinHasher, mix, shingle_hashes, text_slices

CHUNKS, CHUNK_VALUES = 9, 6
#: 64-bit words of a document's sketch.
SKETCH_WORDS = 4
#: Differing sketch bits up to which a document is compared with a hub: 4.5 standard deviations above the
#: mean at 85 %. Documents beyond it stay apart from the hub, so they are loose and none is lost.
SKETCH_CUT = 38

_hasher = MinHasher(64 * SKETCH_WORDS, seed=85)


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(values).view(np.int64))


def _bits(mixed: np.ndarray) -> np.ndarray:
    """One bit of each value, packed into 64-bit words."""
    return np.packbits((mixed >> np.uint64(40)).astype(np.uint8) & 1, axis=1).view(np.uint64)


def _lists(rows: Sequence[np.ndarray]) -> pa.Array:
    """One list of 64-bit codes per row."""
    ends = np.cumsum([0, *map(len, rows)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), _signed(np.concatenate(rows)))


def with_signatures(df: DataFrame, text: str = "text") -> DataFrame:
    """`df` with `n_shingles`, a 128-bit code of the shingle set, its signature and its sketch."""
    columns = {"n_shingles": T.LongType(), "set_a": T.LongType(), "set_b": T.LongType(), "signature": T.BinaryType()}
    columns |= {f"sketch_{k}": T.LongType() for k in range(SKETCH_WORDS)}

    def sign(part: pa.RecordBatch) -> dict[str, pa.Array]:
        sizes, codes, minima = [], [], []
        for _, data, offsets in text_slices(part.column(text)):
            hashes, ends = shingle_hashes(data, offsets)
            sets = [np.unique(hashes[start:end]) for start, end in zip(ends[:-1], ends[1:], strict=True)]
            sizes += map(len, sets)
            codes += ((int(one.sum()), int(mix(one).sum())) if len(one) else (0, 0) for one in sets)
            minima.append(_hasher(hashes, ends))
        values = np.concatenate(minima)
        mixed = mix(values.astype(np.uint64) + np.uint64(1))
        short = (mixed[:, : CHUNKS * CHUNK_VALUES] & np.uint64(0xFFFF)).astype(np.uint16)
        bits = _bits(mixed)
        codes_ = np.array(codes, np.uint64).reshape(-1, 2)
        made = {"n_shingles": pa.array(sizes, pa.int64()), "set_a": _signed(codes_[:, 0]), "set_b": _signed(codes_[:, 1])}
        made["signature"] = pa.array([row.tobytes() for row in short], pa.binary())
        return made | {f"sketch_{k}": _signed(bits[:, k]) for k in range(SKETCH_WORDS)}

    return with_arrow_columns(df, text, columns, sign)


def _with_keys(df: DataFrame) -> DataFrame:
    """One row per document and lookup key: each chunk with one value left out.

    Documents whose chunk differs in one value at most share the key that leaves this value out.
    """

    def keys(part: pa.RecordBatch) -> dict[str, pa.Array]:
        values = np.frombuffer(b"".join(part.column("signature").to_pylist()), np.uint16).reshape(-1, CHUNKS, CHUNK_VALUES).astype(np.uint64)
        factors = mix(np.arange(1, CHUNKS * CHUNK_VALUES + 1, dtype=np.uint64)).reshape(CHUNKS, CHUNK_VALUES) | np.uint64(1)
        terms = mix((values + np.uint64(1)) * factors)
        left_out = mix(terms.sum(axis=2, keepdims=True) - terms + factors)
        return {"keys": _lists(left_out.reshape(len(values), -1))}

    return with_arrow_columns(df, "signature", {"keys": T.ArrayType(T.LongType())}, keys).select("id", F.explode("keys").alias("key"))


def _close(a: str, b: str) -> Column:
    """Whether the sketches and sizes of two aliased rows suggest a link."""
    small, large = F.least(f"{a}.n_shingles", f"{b}.n_shingles"), F.greatest(f"{a}.n_shingles", f"{b}.n_shingles")
    words = (F.bit_count(F.col(f"{a}.sketch_{k}").bitwiseXOR(F.col(f"{b}.sketch_{k}"))) for k in range(SKETCH_WORDS))
    return (reduce(lambda x, y: x + y, words) <= SKETCH_CUT) & (100 * small >= 85 * large)


def _shingle_sets(df: DataFrame) -> DataFrame:
    """`id` and `shingles`, the sorted distinct hashes of a text."""

    def gather(part: pa.RecordBatch) -> dict[str, pa.Array]:
        sets = []
        for _, data, offsets in text_slices(part.column("text")):
            hashes, ends = shingle_hashes(data, offsets)
            sets += (np.unique(hashes[start:end]) for start, end in zip(ends[:-1], ends[1:], strict=True))
        return {"shingles": _lists(sets)}

    return with_arrow_columns(df, "text", {"shingles": T.ArrayType(T.LongType())}, gather).drop("text")


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (`id`, `hub` and more columns) whose full shingle sets have at least 85 % in common."""
    hubs = sets.select(F.col("id").alias("hub"), F.col("shingles").alias("hub_shingles"))
    joined = pairs.join(shuffled(sets), "id").join(shuffled(hubs), "hub")

    def compare(part: pa.RecordBatch) -> dict[str, pa.Array]:
        linked = []
        for one, other in zip(part.column("shingles"), part.column("hub_shingles"), strict=True):
            a, b = one.values.to_numpy(), other.values.to_numpy()
            common = len(np.intersect1d(a, b, assume_unique=True))
            linked.append(100 * common >= 85 * (len(a) + len(b) - common))
        return {"linked": pa.array(linked, pa.bool_())}

    return with_arrow_columns(joined, "shingles", {"linked": T.BooleanType()}, compare).where("linked").select(*pairs.columns)


def rare_shingles(loose: DataFrame) -> DataFrame:
    """The rarest shingles of documents (`id`, `group`, `shingles`), enough of them to find every link.

    All shingles are put in one order, from rare to common; those within one group come first and are left
    out, as they link no groups. `rest` counts the document's shingles from this one to the end of the order,
    so two documents have at most the smaller `rest` in common if this is the first shingle that they share.
    A link needs 17/37 of both sizes together in common. So the larger document of a linked pair has their
    first shared shingle where `rest` is 17/20 of its size or more, and the smaller one where it is 34/37.
    """
    each = loose.select("id", "group", F.size("shingles").cast("long").alias("size"), F.explode("shingles").alias("shingle"))
    uses = each.groupBy("shingle").agg(F.count("*").alias("uses"), F.min("group").alias("low"), F.max("group").alias("high"))
    common_first = Window.partitionBy("id").orderBy(F.desc("uses"), "shingle")
    placed = each.join(shuffled(uses.where("low < high").select("shingle", "uses")), "shingle").withColumn("rest", F.row_number().over(common_first).cast("long"))
    return placed.where("20 * rest >= 17 * size").select("shingle", "id", "group", "size", "rest")


def _may_link(a: str, b: str) -> Column:
    """Whether two aliased rows of one shingle, in different groups, leave room for a link."""
    room = 37 * F.least(f"{a}.rest", f"{b}.rest") >= 17 * (F.col(f"{a}.size") + F.col(f"{b}.size"))
    return (F.col(f"{a}.shingle") == F.col(f"{b}.shingle")) & (F.col(f"{a}.group") != F.col(f"{b}.group")) & room


def _group_tries(rare: DataFrame) -> DataFrame:
    """Every document with one document of each other group that it may link to, the one with the most room."""
    most = F.max_by(F.struct("id", "size", "rest"), F.struct(37 * F.col("rest") - 17 * F.col("size"), "id")).alias("best")
    best = rare.where("37 * rest >= 34 * size").groupBy("shingle", "group").agg(most).select("shingle", "group", "best.*")
    tries = rare.alias("a").join(shuffled(best.alias("b")), _may_link("a", "b"))
    return tries.select("a.id", F.col("b.id").alias("hub"), "a.group", F.col("b.group").alias("other")).distinct()


def candidate_pairs(rare: DataFrame) -> DataFrame:
    """All pairs of documents in different groups that may be linked, each once: `id`, `hub` and their groups.

    Documents meet the bounds of whole groups first, so documents of one group are never paired.
    """
    fewer = rare.where("37 * rest >= 34 * size")
    bounds = fewer.groupBy("shingle", "group").agg(F.min("size").alias("size"), F.max("rest").alias("rest"))
    near = rare.alias("a").join(shuffled(bounds.alias("b")), _may_link("a", "b") & (F.col("a.size") >= F.col("b.size")))
    near = near.select("a.*", F.col("b.group").alias("other"))
    ordered = F.struct("a.size", "a.id") > F.struct("b.size", "b.id")
    pairs = near.alias("a").join(shuffled(fewer.alias("b")), (F.col("a.other") == F.col("b.group")) & _may_link("a", "b") & ordered)
    return pairs.select("a.id", F.col("b.id").alias("hub"), "a.group", "a.other").distinct()


def _merged(links: DataFrame, *tables: DataFrame) -> list[DataFrame]:
    """The tables with the groups that links (`group`, `other`) connect made one, named by the smallest."""
    names = shuffled(connected_components(links, "group", "other").select(F.col("id").alias("group"), "component"))
    return [df.join(names, "group", "left").withColumn("group", F.coalesce("component", "group")).drop("component") for df in tables]


def near_duplicate_groups(df: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """`doc_id`, `n_shingles`, `component_id` (smallest id of the group) and `kept` (whether it is this one) of every row."""
    documents = df.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    signed = written(with_signatures(documents).drop("text"), "signatures")
    code, traits = ["set_a", "set_b", "n_shingles"], ["signature", *(f"sketch_{k}" for k in range(SKETCH_WORDS))]
    usable = signed.where("n_shingles > 0 and id is not null")
    first = F.min_by(F.struct(*traits), "id").alias("traits")
    distinct = written(usable.groupBy(*code).agg(F.min("id").alias("id"), first).select(*code, "id", "traits.*"), "distinct-sets")
    sketches = distinct.drop("signature", "set_a", "set_b")

    keys = _with_keys(distinct.select("id", "signature"))
    hubs = keys.groupBy("key").agg(F.min("id").alias("hub"), F.max("id").alias("last")).where("hub < last")
    shared = written(keys.join(shuffled(hubs.select("key", "hub")), "key"), "shared-keys")
    tries = shared.where("id > hub").select("id", "hub").distinct()
    tries = tries.join(shuffled(sketches.alias("a")), "id").join(shuffled(sketches.withColumnRenamed("id", "hub").alias("b")), "hub").where(_close("a", "b"))
    tries = tries.groupBy("id").agg(F.min("hub").alias("hub"))

    wanted = written(shared.select("id").distinct(), "compared-ids")
    sets = written(_shingle_sets(documents.join(shuffled(wanted), "id", "left_semi")), "shingle-sets")
    links = written(_confirmed(tries, sets), "near-links")
    (groups,) = _merged(links.toDF("group", "other"), distinct.select("id", F.col("id").alias("group")))
    groups = written(groups, "near-groups")

    labelled = shared.join(shuffled(groups), "id")
    mixed = labelled.groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high").select("key")
    loose = labelled.join(shuffled(mixed), "key").select("id", "group").distinct()
    rare = written(rare_shingles(sets.join(shuffled(loose), "id")), "rare-shingles")
    for find in (_group_tries, candidate_pairs):
        more = written(_confirmed(find(rare), sets), "near-links")
        rare, groups = _merged(more, rare, groups)

    classes = distinct.select(*code, "id").join(shuffled(groups), "id").select(*code, F.col("group").alias("class"))
    component = F.coalesce("class", "id")
    return signed.join(shuffled(classes), code, "left").select(
        F.col("id").alias("doc_id"), "n_shingles", component.alias("component_id"), F.coalesce(F.col("id") == component, F.lit(True)).alias("kept")
    )


def drop_near_duplicates(df: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """`df` with one document of each near-duplicate group, the one with the smallest id."""
    dropped = written(near_duplicate_groups(df, doc_id, text).where("not kept").select(F.col("doc_id").alias("dropped_id")), "dropped-ids")
    return df.join(shuffled(dropped), df[doc_id] == dropped["dropped_id"], "left_anti")
