"""Removal of every passage that occurs twice or more anywhere in the corpus, byte by byte.

A byte goes if it lies in a string of `length` bytes that also starts somewhere else, in the same or
another document. The rule is judged on the input, so all copies of a passage go, the first included.

Sorting every suffix of the corpus would move many times its size. Instead:

1. Each task cuts its texts into sections by content. The anchor of a start position is the smallest hash
   of 16 bytes among the next `WINDOW` positions, so equal strings have anchors at equal places. A section is
   a run of starts with one anchor, about a hundredth as many as there are bytes.
2. Sections merge into blocks by the bytes that follow their anchors, counted map-side first. Blocks of one
   section hold no repeat and are dropped. The others are refined by the whole string around the section:
   where that recurs, all starts of the section are repeats.
3. Sections that recur only in part lie at the edges of passages. One section for each different string of a
   mixed block is refined once more, start by start.

Texts are shuffled by document once: both joins that need them read the same exchange. Their key is a
struct, which is never null, so the planner adds no filter that would make the two sides differ.

A passage in a third of all documents is a few sections with large counts, never a large group in one task.
Null texts are empty. Texts shorter than `length` have no repeats. Rows need distinct ids; a null id is left as it is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curbtally.llm.frames import parts_of, with_arrow_columns, written
from curbtally.llm.shingles import mix, text_slices

GRAM = 16
WINDOW = 200
_BASE = 0x9E3779B97F4A7C15
_CODES = np.random.default_rng(400).integers(1, 2**63, 256, dtype=np.uint64)


class Rolling:
    """Hashes of any substrings of a byte array in constant time each."""

    _powers = np.ones(1, np.uint64)
    _inverses = np.ones(1, np.uint64)

    def __init__(self, data: np.ndarray) -> None:
        if len(Rolling._powers) <= len(data):
            size = len(data) + 1
            for name, base in (("_powers", _BASE), ("_inverses", pow(_BASE, -1, 2**64))):
                powers = np.full(size, np.uint64(base))
                powers[0] = 1
                setattr(Rolling, name, np.multiply.accumulate(powers))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_CODES[data] * Rolling._powers[: len(data)], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * Rolling._inverses[starts])


def _smallest_ahead(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each run of `width` values."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def _sections(data: np.ndarray, offsets: np.ndarray, length: int) -> dict[str, np.ndarray]:
    """Row, first and last start, anchor (all within the text), and the codes of a section's block and whole string."""
    roomy = np.flatnonzero(np.diff(offsets) >= length)
    if not len(roomy):
        return {name: np.zeros(0, np.int64) for name in ("row", "first", "last", "anchor", "block", "whole")}
    rolling = Rolling(data)
    places = np.arange(len(data) - GRAM + 1)
    grams = (rolling.sums[GRAM:] - rolling.sums[:-GRAM]) * Rolling._inverses[: len(places)]
    grams = (mix(grams) & np.uint64(0xFFFFFFFF00000000)) | (np.uint64(0xFFFFFFFF) - places.astype(np.uint64))
    anchors = _smallest_ahead(grams, WINDOW)
    open_ = np.zeros(len(data) + 1, np.int8)
    open_[offsets[roomy]] += 1
    open_[offsets[roomy + 1] - length + 1] -= 1
    starts = np.flatnonzero(np.cumsum(open_, dtype=np.int8))
    own = anchors[starts]
    edges = np.flatnonzero((own[1:] != own[:-1]) | (starts[1:] != starts[:-1] + 1)) + 1
    first, last = starts[np.concatenate([[0], edges])], starts[np.concatenate([edges, [len(starts)]]) - 1]
    anchor = (np.uint64(0xFFFFFFFF) - (anchors[first] & np.uint64(0xFFFFFFFF))).astype(np.int64)
    row = np.searchsorted(offsets, first, side="right") - 1
    whole = mix(rolling(first, last + length) + (anchor - first).astype(np.uint64))
    block = rolling(anchor, anchor + length - WINDOW + 1)
    base = offsets[row]
    return {"row": row, "first": first - base, "last": last - base, "anchor": anchor - base, "block": block.view(np.int64), "whole": whole.view(np.int64)}


def _all_sections(documents: DataFrame, length: int) -> DataFrame:
    id_field = documents.schema["id"]
    schema = T.StructType([id_field, *(T.StructField(name, T.IntegerType()) for name in ("first", "last", "anchor")), *(T.StructField(name, T.LongType()) for name in ("block", "whole"))])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts_of(batches, "text"):
            for start, data, offsets in text_slices(part.column("text")):
                found = _sections(data, offsets, length)
                ids = part.column("id").take(pa.array(found["row"] + start))
                places = [pa.array(found[name].astype(np.int32)) for name in ("first", "last", "anchor")]
                yield pa.RecordBatch.from_arrays([ids, *places, pa.array(found["block"]), pa.array(found["whole"])], names=schema.names)

    return documents.mapInArrow(cut, schema)


def _single_starts(documents: DataFrame, sections: DataFrame, length: int) -> DataFrame:
    """`id`, `start` and `code` (of the string there and its place in the block) for every start of the given sections."""
    lists = sections.groupBy(F.struct("id").alias("key")).agg(F.collect_list(F.struct("first", "last", "anchor", "block")).alias("sections"))
    schema = T.StructType([sections.schema["id"], T.StructField("start", T.IntegerType()), T.StructField("code", T.LongType())])

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts_of(batches, "text"):
            for row, text in enumerate(part.column("text")):
                rolling = Rolling(np.frombuffer(text.as_buffer(), np.uint8))
                of_row = part.column("sections")[row].values.flatten()
                first, last, anchor, block = (values.to_numpy() for values in of_row)
                sizes = last - first + 1
                starts = np.arange(sizes.sum()) + np.repeat(first - (np.cumsum(sizes) - sizes), sizes)
                codes = mix(rolling(starts, starts + length) ^ mix(np.repeat(block.view(np.uint64), sizes) + (np.repeat(anchor, sizes) - starts).astype(np.uint64)))
                ids = pa.array([part.column("id")[row].as_py()] * len(starts), part.column("id").type)
                yield pa.RecordBatch.from_arrays([ids, pa.array(starts.astype(np.int32)), pa.array(codes.view(np.int64))], names=schema.names)

    return documents.join(lists, "key").select("key.id", "text", "sections").mapInArrow(spread, schema)


def repeated_starts(documents: DataFrame, length: int) -> DataFrame:
    """`id`, `first` and `last`: runs of positions where a string starts that also starts elsewhere.

    `documents` has `key`, a struct of the `id`, and `text`.
    """
    long_ones = documents.select("key.id", "text").where((F.octet_length("text") >= length) & F.col("id").isNotNull())
    sections = written(_all_sections(long_ones, length), "text-sections")
    blocks = sections.groupBy("block").agg(F.count("*").alias("n"), F.min("whole").alias("low"), F.max("whole").alias("high")).where("n > 1")
    blocks = written(blocks.select("block", (F.col("low") != F.col("high")).alias("mixed")), "text-blocks")
    shared = written(sections.join(blocks, "block"), "shared-sections")

    strings = shared.where("mixed").groupBy("block", "whole").agg(F.count("*").alias("n"), F.min(F.struct("id", "first", "last", "anchor")).alias("one"))
    strings = written(strings.select("block", "whole", "n", "one.*"), "section-strings")
    again = strings.where("n > 1").select("block", "whole")
    full = shared.where("not mixed").select("id", "first", "last").union(shared.join(again, ["block", "whole"], "left_semi").select("id", "first", "last"))

    # One shuffle: a window sorts and, where a string has very many edges, spills its rows.
    alike = Window.partitionBy("code")
    starts = _single_starts(documents, strings, length).withColumn("n", F.count("*").over(alike)).where("n > 1")
    return full.union(starts.select("id", F.col("start").alias("first"), F.col("start").alias("last")))


def without_repeats(df: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = 400) -> DataFrame:
    """`doc_id`, `n_bytes`, `n_removed`, `n_spans` (removed runs) and `kept_bytes` of every document."""
    documents = df.select(F.struct(F.col(doc_id).alias("id")).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    runs = repeated_starts(documents, length).groupBy(F.struct("id").alias("key")).agg(F.collect_list(F.struct("first", "last")).alias("runs"))
    columns = {"n_bytes": T.LongType(), "n_removed": T.LongType(), "n_spans": T.LongType(), "kept_bytes": T.BinaryType()}

    def remove(part: pa.RecordBatch) -> dict[str, pa.Array]:
        made = []
        for text_, runs_ in zip(part.column("text"), part.column("runs"), strict=True):
            data = np.frombuffer(text_.as_buffer() or b"", np.uint8)
            if not runs_.is_valid:
                made.append((len(data), 0, 0, data.tobytes()))
                continue
            first, last = (values.to_numpy() for values in runs_.values.flatten())
            depth = np.zeros(len(data) + 1, np.int64)
            np.add.at(depth, first, 1)
            np.add.at(depth, last + length, -1)
            gone = np.cumsum(depth[:-1]) > 0
            made.append((len(data), int(gone.sum()), int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum()), data[~gone].tobytes()))
        return {name: pa.array(values, kind) for name, values, kind in zip(columns, zip(*made, strict=True), [pa.int64()] * 3 + [pa.binary()], strict=True)}

    joined = documents.join(runs, "key", "left").select("key.id", "text", "runs")
    return with_arrow_columns(joined, "text", columns, remove).select(F.col("id").alias("doc_id"), *columns)
