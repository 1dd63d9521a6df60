"""Alignment of two tokenizers' tokens over the same texts, and how often each pair of tokens overlaps.

Tokenizer A is a byte-level BPE file in JSON, B a sentence-piece model. Where tokens of both end at the same
byte, a group ends. Tokens whose bytes overlap are linked. A link counts for as much as its pair of ids is linked
in the whole corpus. The corpus holds many links for every word, so they are counted outside memory:

1. Each task gathers links as (B id, A id, document). When its buffer is full, it sorts them, cuts them by radix
   of the B id into cells, and spills each cell as a compressed run.
2. Runs of a cell are merged by a heap that always takes the lowest B id next. All pairs of one B id come together,
   so the pairs are counted and each B id's highest count is known without a table of all pairs.
3. Each cell's counts meet its runs again, in the same order, and every run's documents get their share back.

A task merges at most `MERGED_RUNS` runs of a cell, so a common token in a large corpus is spread over many tasks.
What a task holds is bounded by its buffer and by the two vocabularies, not by the corpus.

A text has no tokens if it is null or empty, or if either tokenizer's bytes don't give the text back. Its numbers are
then 0 and its groups ''. Repeated rows and ids keep their own rows. Other columns are not read.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from functools import cached_property
from heapq import merge
from itertools import chain, groupby
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curbtally.llm.frames import parts_of, written

#: The split pattern of the byte-level vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Links that a task gathers before it spills them, and radix cells of the B id.
BUFFERED_LINKS, CELLS = 1 << 21, 32
#: Text bytes aligned at a time; each takes about a hundred bytes of working memory.
ALIGNED_BYTES = 1 << 20
#: Runs of one cell that one task merges.
MERGED_RUNS = 64
#: Bits for a document's place in its spill. A spill has fewer documents than links.
PLACE_BITS = 24

DOCUMENT = "n_a long, n_b long, n_groups long, n_links long, groups string"


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: printable ones themselves, others from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in plain]
    return {chr(byte): byte for byte in plain} | {chr(0x100 + at): byte for at, byte in enumerate(others)}


class TokenPair:
    """Both tokenizers, sent once to every executor as their files' contents; their size is fixed."""

    _made: dict[int, TokenPair] = {}

    def __init__(self, spark: SparkSession, a_file: str, b_file: str) -> None:
        contents = (json.loads(Path(a_file).read_text())["model"], Path(b_file).read_bytes())
        self.files, self.key = spark.sparkContext.broadcast(contents), hash((a_file, b_file))

    def __getstate__(self) -> dict:
        return {"files": self.files, "key": self.key}

    def get(self) -> TokenPair:
        """The tokenizers of this Python worker, which stay from task to task."""
        return TokenPair._made.setdefault(self.key, self)

    @cached_property
    def a(self) -> tiktoken.Encoding:
        return tiktoken.Encoding("a", pat_str=PATTERN, mergeable_ranks={token: at for at, token in enumerate(self.a_bytes)}, special_tokens={})

    @cached_property
    def a_bytes(self) -> list[bytes]:
        """Bytes by id. Single bytes come first, then one token per merge in order, which makes ids merge ranks."""
        model, letters = self.files.value[0], _byte_letters()
        ids = model["vocab"]
        merges = [pair if isinstance(pair, list) else pair.split(" ") for pair in model["merges"]]
        if [ids["".join(pair)] for pair in merges] != [*range(256, 256 + len(merges))]:
            raise ValueError("the ids of the vocabulary must follow its merges")
        tokens = sorted((at, token) for token, at in ids.items() if at < 256 + len(merges))
        return [bytes(map(letters.__getitem__, token)) for _, token in tokens]

    @cached_property
    def b(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.files.value[1])

    @cached_property
    def b_bytes(self) -> list[bytes]:
        pieces = [(self.b.id_to_piece(at), self.b.is_byte(at)) for at in range(self.b.get_piece_size())]
        return [bytes([int(piece[3:5], 16)]) if single else piece.replace("▁", " ").encode() for piece, single in pieces]

    @cached_property
    def tables(self) -> tuple[_Tokens, _Tokens]:
        return _Tokens(self.a_bytes), _Tokens(self.b_bytes)


class _Tokens:
    """Byte lengths of a vocabulary's tokens, and their ids in decimal digits padded with zero bytes."""

    def __init__(self, tokens: list[bytes]) -> None:
        self.sizes = np.array([len(token) for token in tokens])
        width = len(str(len(tokens)))
        self.digits = np.array([str(at).encode() for at in range(len(tokens))], f"S{width}").view(np.uint8).reshape(-1, width)


def _encode(pair: TokenPair, texts: list[str | None]) -> tuple[list[list[int]], list[list[int]]]:
    """Ids of both tokenizers for each text; none for both if either doesn't give the text back."""
    every_a = [pair.a.encode_ordinary(f" {text}") if text else [] for text in texts]
    every_b = pair.b.encode([text or "" for text in texts], num_threads=1)
    for at, text in enumerate(texts):
        data = f" {text}".encode() if text else None
        if any(b"".join(map(tokens.__getitem__, ids[at])) != data for tokens, ids in ((pair.a_bytes, every_a), (pair.b_bytes, every_b))):
            every_a[at], every_b[at] = [], []
    return every_a, every_b


class _Aligned:
    """Groups and links of a run of texts, over their bytes one after the other."""

    def __init__(self, pair: TokenPair, texts: list[str | None]) -> None:
        every_a, every_b = _encode(pair, texts)
        self.n_a, self.n_b = (np.array([len(ids) for ids in every]) for every in (every_a, every_b))
        self.a, self.b = (np.fromiter(chain.from_iterable(every), np.int64) for every in (every_a, every_b))
        self.tables = pair.tables
        ends_a, ends_b = (np.cumsum(table.sizes[ids]) for table, ids in zip(self.tables, (self.a, self.b), strict=True))
        first = np.searchsorted(ends_b, ends_a - self.tables[0].sizes[self.a], side="right")  # B token at each A token's first byte
        last = np.searchsorted(ends_b, ends_a)
        self.closes_a = ends_b[last] == ends_a if len(ends_b) else np.zeros(0, bool)
        self.closes_b = np.zeros(len(ends_b), bool)
        self.closes_b[last[self.closes_a]] = True
        self.first, self.n_links = first, last - first + 1
        self.document = np.repeat(np.arange(len(texts)), self.n_a)  # of each A token

    def counts(self) -> dict[str, np.ndarray]:
        per_text = lambda values: np.bincount(self.document, values, len(self.n_a)).astype(np.int64)
        return {"n_a": self.n_a, "n_b": self.n_b, "n_groups": per_text(self.closes_a), "n_links": per_text(self.n_links)}

    def links(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """B id, A id and text of every link."""
        before = np.cumsum(self.n_links) - self.n_links
        b_token = np.arange(self.n_links.sum()) + np.repeat(self.first - before, self.n_links)
        return self.b[b_token], np.repeat(self.a, self.n_links), np.repeat(self.document, self.n_links)

    def groups(self) -> list[str]:
        """Each text's groups as `a1,a2|b1;a3|b2,b3`."""
        group_a, group_b = np.cumsum(self.closes_a) - self.closes_a, np.cumsum(self.closes_b) - self.closes_b
        b_before = np.concatenate([[0], np.flatnonzero(self.closes_b) + 1])
        a_through = np.flatnonzero(self.closes_a) + 1
        width = max(table.digits.shape[1] for table in self.tables)
        signs = np.zeros((len(self.a) + len(self.b), width + 1), np.uint8)
        for table, ids, at, closes, end in (
            (self.tables[0], self.a, np.arange(len(self.a)) + b_before[group_a], self.closes_a, "|"),
            (self.tables[1], self.b, np.arange(len(self.b)) + a_through[group_b], self.closes_b, ";"),
        ):
            signs[at, : table.digits.shape[1]] = table.digits[ids]
            signs[at, -1] = np.where(closes, ord(end), ord(","))
        shown = signs != 0
        ends = np.concatenate([[0], np.cumsum(shown.sum(axis=1))])[np.concatenate([[0], np.cumsum(self.n_a + self.n_b)])]
        text = signs[shown].tobytes().decode()
        return [text[start : max(start, end - 1)] for start, end in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)]


def _packed(*arrays: np.ndarray) -> bytes:
    """Arrays of whole numbers as compressed bytes. Lowest bytes come first, then the next: the high ones are mostly zero."""
    sizes = np.array([len(array) for array in arrays], np.int64)
    planes = [np.ascontiguousarray(array.astype(np.uint32).view(np.uint8).reshape(-1, 4).T).tobytes() for array in arrays]
    return zstandard.compress(b"".join([sizes.tobytes(), *planes]), 3)


def _unpacked(data: bytes, n: int) -> list[np.ndarray]:
    raw = zstandard.decompress(data)
    arrays, at = [], 8 * n
    for size in np.frombuffer(raw, np.int64, n).tolist():
        planes = np.frombuffer(raw, np.uint8, 4 * size, at).reshape(4, size)
        arrays.append(np.ascontiguousarray(planes.T).view(np.uint32).ravel().astype(np.int64))
        at += 4 * size
    return arrays


class _Spiller:
    """Gathers links of one task and turns a full buffer into runs, one per cell."""

    def __init__(self, n_a: int, n_b: int) -> None:
        self.a_bits, self.b_bits = n_a.bit_length(), (n_b // CELLS).bit_length()
        self.spill, self.places, self.links, self.size = TaskContext.get().partitionId() << 24, 0, [], 0

    def add(self, b: np.ndarray, a: np.ndarray, place: np.ndarray) -> None:
        """One number per link that sorts by cell, B id, A id and document."""
        self.links.append((((b % CELLS << self.b_bits | b // CELLS) << self.a_bits | a) << PLACE_BITS) | place)
        self.size += len(b)

    def runs(self) -> Iterator[tuple[int, bytes, bytes]]:
        """For each cell its pairs with their number of links, and the documents and links of each pair."""
        if not self.size:
            return
        rows = np.concatenate(self.links)
        self.links, self.size = [], 0
        rows.sort()
        firsts = np.flatnonzero(np.concatenate([[True], rows[1:] != rows[:-1]]))
        links, rows = np.diff(np.append(firsts, len(rows))), rows[firsts]
        cells = np.searchsorted(rows, np.arange(CELLS + 1) << self.b_bits + self.a_bits + PLACE_BITS)
        for cell, (low, high) in enumerate(zip(cells[:-1].tolist(), cells[1:].tolist(), strict=True)):
            if low < high:
                pair = rows[low:high] >> PLACE_BITS
                starts = np.flatnonzero(np.concatenate([[True], pair[1:] != pair[:-1]]))
                documents, totals = np.diff(np.append(starts, high - low)), np.add.reduceat(links[low:high], starts)
                b, a = pair[starts] >> self.a_bits & (1 << self.b_bits) - 1, pair[starts] & (1 << self.a_bits) - 1
                yield cell, _packed(b, a, totals), _packed(documents, rows[low:high] & (1 << PLACE_BITS) - 1, links[low:high])


def _align_and_spill(df: DataFrame, pair: TokenPair, doc_id: str, text: str, buffered_links: int) -> DataFrame:
    """One row per document with its counts and groups, and the spilled runs as rows without a document."""
    kind = df.schema[doc_id].dataType
    run = T.StructType([T.StructField("cell", T.IntegerType()), T.StructField("pairs", T.BinaryType()), T.StructField("documents", T.BinaryType())])
    schema = T.StructType([T.StructField("doc_id", kind), *T._parse_datatype_string(DOCUMENT).fields, T.StructField("spill", T.LongType()), T.StructField("place", T.IntegerType()), *run.fields])

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = pair.get()
        spiller = _Spiller(len(made.a_bytes), len(made.b_bytes))

        def spilled() -> Iterator[pa.RecordBatch]:
            for row in spiller.runs():
                yield _batch(schema, doc_type, {"spill": [spiller.spill], **{name: [value] for name, value in zip(("cell", "pairs", "documents"), row, strict=True)}})
            spiller.spill, spiller.places = spiller.spill + 1, 0

        doc_type = None
        for part in parts_of(batches, text, ALIGNED_BYTES):
            doc_type = part.column(doc_id).type
            aligned = _Aligned(made, part.column(text).to_pylist())
            b, a, document = aligned.links()
            places = spiller.places + np.arange(part.num_rows)
            spiller.add(b, a, places[document])
            spiller.places += part.num_rows
            yield _batch(schema, doc_type, {
                "doc_id": part.column(doc_id), **aligned.counts(), "groups": aligned.groups(),
                "spill": np.full(part.num_rows, spiller.spill), "place": places.astype(np.int32),
            })
            if spiller.size >= buffered_links or spiller.places >= 1 << PLACE_BITS - 1:
                yield from spilled()
        if doc_type is not None:
            yield from spilled()

    return df.select(doc_id, text).mapInArrow(align, schema)


def _batch(schema: T.StructType, doc_type: pa.DataType, columns: dict) -> pa.RecordBatch:
    """An Arrow batch with nulls in the columns not given."""
    types = {"doc_id": doc_type, "groups": pa.string(), "place": pa.int32(), "cell": pa.int32(), "pairs": pa.binary(), "documents": pa.binary()}
    size = len(next(iter(columns.values())))
    arrays = [pa.array(columns[name], types.get(name, pa.int64())) if name in columns and not isinstance(columns[name], pa.Array) else columns.get(name, pa.nulls(size, types.get(name, pa.int64()))) for name in schema.names]
    return pa.RecordBatch.from_arrays(arrays, names=schema.names)


def _merged(runs: list[bytes]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """B ids in order, each with its A ids and their links over all runs: a heap holds the next B id of every run."""
    opened = [_unpacked(run, 3) for run in runs]

    def by_b(run: int) -> Iterator[tuple[int, int, int, int]]:
        ids, starts = np.unique(opened[run][0], return_index=True)
        yield from zip(ids.tolist(), [run] * len(ids), starts.tolist(), [*starts[1:].tolist(), len(opened[run][0])], strict=True)

    for b, slices in groupby(merge(*map(by_b, range(len(runs)))), itemgetter(0)):
        parts = [(opened[run][1][start:end], opened[run][2][start:end]) for _, run, start, end in slices]
        a, links = parts[0] if len(parts) == 1 else map(np.concatenate, zip(*parts, strict=True))
        if len(parts) > 1:
            order = np.argsort(a, kind="stable")
            a, links = a[order], links[order]
            starts = np.flatnonzero(np.concatenate([[True], a[1:] != a[:-1]]))
            a, links = a[starts], np.add.reduceat(links, starts)
        yield b, a, links


def _by_group(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, Iterator[dict]]]:
    """Rows of a sorted partition by cell and share."""
    rows = (row for batch in batches for at in range(batch.num_rows) for row in batch.slice(at, 1).to_pylist())
    return groupby(rows, lambda row: (row["cell"], row["share"]))


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for (cell, _), rows in _by_group(batches):
        merged = list(_merged([row["pairs"] for row in rows]))
        b = np.repeat([b for b, _, _ in merged], [len(a) for _, a, _ in merged])
        columns = [np.full(len(b), cell, np.int32), b, *(np.concatenate([part[at] for part in merged]) for at in (1, 2))]
        yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names=["cell", "b", "a", "links"])


def _give_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The share of every run's documents: links of a best pair, and the corpus counts of all links."""
    for _, rows in _by_group(batches):
        key = counts = best = None
        for row in rows:
            if row["totals"] is not None:  # the first of its group
                b, a, counts, best = (np.array([one[name] for one in row["totals"]], np.int64) for name in ("b", "a", "links", "best"))
                key = b << 32 | a
                continue
            b, a, _ = _unpacked(row["pairs"], 3)
            documents, place, links = _unpacked(row["documents"], 3)
            pair = np.repeat(np.searchsorted(key, b << 32 | a), documents)
            places, at = np.unique(place, return_inverse=True)
            shares = np.zeros((2, len(places)), np.int64)
            np.add.at(shares[0], at, best[pair] * links)
            np.add.at(shares[1], at, counts[pair] * links)
            columns = [np.full(len(places), row["spill"]), places.astype(np.int32), *shares]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names=["spill", "place", "n_best", "count_sum"])


def _dealt(df: DataFrame, function: Callable, schema: str, *order: str) -> DataFrame:
    """`function` over the rows of each cell and share together."""
    return df.repartition("cell", "share").sortWithinPartitions("cell", "share", *order).mapInArrow(function, schema)


def align_tokens(
    df: DataFrame, pair: TokenPair, doc_id: str = "doc_id", text: str = "text", kept_groups: Column | None = None, buffered_links: int = BUFFERED_LINKS
) -> DataFrame:
    """`doc_id`, `n_a`, `n_b`, `n_groups`, `n_links`, `groups`, `n_best` and `count_sum` for every row.

    `n_best` counts links whose pair is the most linked one of its B id (ties included); `count_sum` adds up the
    corpus count of every link. `kept_groups` is what to keep of the column `groups`, such as a digest: the groups
    themselves are longer than the texts.
    """
    spilled = _align_and_spill(df, pair, doc_id, text, buffered_links)
    rows = written(spilled if kept_groups is None else spilled.withColumn("groups", kept_groups), "token-alignment")
    runs = rows.where("cell is not null").select("spill", "cell", "pairs", "documents")
    shares = -(-runs.select("spill").distinct().count() // MERGED_RUNS) or 1
    shared = runs.withColumn("share", F.pmod(F.hash("spill"), F.lit(shares)))

    partial = _dealt(shared.select("cell", "share", "pairs"), _count_pairs, "cell int, b long, a long, links long")
    counted = partial.groupBy("cell", "b", "a").agg(F.sum("links").alias("links"))
    # One row per B id, then one per cell; both are bounded by the vocabularies.
    per_b = counted.groupBy("cell", "b").agg(F.max("links").alias("top"), F.collect_list(F.struct("a", "links")).alias("pairs"))
    flagged = F.transform("pairs", lambda one: F.struct("b", one["a"].alias("a"), one["links"].alias("links"), (one["links"] == F.col("top")).cast("int").alias("best")))
    totals = per_b.groupBy("cell").agg(F.array_sort(F.flatten(F.collect_list(flagged))).alias("totals"))

    every = totals.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(shares - 1)))).unionByName(shared, allowMissingColumns=True)
    given = _dealt(every, _give_back, "spill long, place int, n_best long, count_sum long", F.col("totals").isNull())
    sums = given.groupBy("spill", "place").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    documents = rows.where("cell is null").drop("cell", "pairs", "documents")
    return documents.join(sums, ["spill", "place"], "left").drop("spill", "place").na.fill(0, ["n_best", "count_sum"])
