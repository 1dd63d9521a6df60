"""Byte-level BPE encoding and decoding of whole texts with a public rank file.

A text is split into pre-tokens, and each pre-token is merged on its own: the pair of neighbouring
tokens with the lowest merge rank joins first, the leftmost one on ties. Candidate pairs wait in one
bucket of linked-list positions per rank, and a two-level bitmap over the ranks finds the first
bucket in use by find-first-set. A merge leaves old entries behind; they are skipped when their turn
comes. Finding the next pair therefore costs the same however long the pre-token is, so a text that
is one unbroken run of letters takes time near its length, not its square. Many short pre-tokens share
one queue: taking the lowest rank of all takes the lowest of each, so every one merges in its own order.
Where a bucket holds positions of many pre-tokens, the first pair of each is joined in one step.

Null and empty texts have no tokens. Repeated rows are encoded alike, and extra columns pass through.
"""

from __future__ import annotations

import base64
import re
import sys
import unicodedata
from array import array
from collections import defaultdict
from collections.abc import Iterable
from functools import cache
from heapq import heappop, heappush
from itertools import chain, count, islice, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from curbtally.llm.frames import with_arrow_columns

# White space of the Unicode standard.
SPACES = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Memory for the pre-tokens that a worker remembers, what each takes beside its characters, and the longest one that
#: stays when the memory is full.
REMEMBERED_BYTES, ENTRY_BYTES, REMEMBERED_CHARS = 128 << 20, 150, 40
#: Bytes of new pre-tokens that share one merge queue; a single longer one is merged alone.
MERGED_BYTES = 1 << 20
#: Positions in a bucket from which on pairs are joined at once, and the longest pre-token that takes part. It bounds
#: how often a pair can repeat in one pre-token, where each must wait for the one before it.
MANY, SHORT_BYTES = 16, 64
#: Bits that hold any rank, and a token that no rank table has.
RANK_BITS = 20
GAP = (1 << RANK_BITS) - 1


@cache
def split_pattern() -> re.Pattern[str]:
    """Contractions, words, numbers, other signs (each with one space before it) and white space."""
    letters, numbers = _class_of("L"), _class_of("N")
    # Most words are Latin and end before anything else; a short list of ranges is quicker to test.
    latin = " ?[A-Za-zÀ-ÖØ-öø-ɏ]++(?![^\\x00-ɏ])"
    # So do most other signs, which are ASCII and end before a letter, a digit or white space.
    signs = r" ?[!-/:-@\[-`{-~]++(?![^A-Za-z0-9\t-\r ])"
    return re.compile(
        f"'(?:[stmd]|re|ve|ll)|{latin}|{signs}| ?[{letters}]+| ?[{numbers}]+| ?[^{SPACES}{letters}{numbers}]+|[{SPACES}]+(?![^{SPACES}])|[{SPACES}]+"
    )


def _class_of(major: str) -> str:
    """The ranges of all characters of a major Unicode category, for use inside brackets."""
    ranges, start = [], None
    for code in range(sys.maxunicode + 2):
        inside = code <= sys.maxunicode and unicodedata.category(chr(code))[0] == major
        if inside and start is None:
            start = code
        elif not inside and start is not None:
            ranges.append(f"{re.escape(chr(start))}-{re.escape(chr(code - 1))}")
            start = None
    return "".join(ranges)


class ByteBpe:
    """Encoder and decoder for one table of token bytes and ranks."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        by_rank = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(map(by_rank.get, range(max(by_rank) + 1)), pa.binary())
        #: Remembered pre-tokens by number, and by that number their token ids and how often they were met.
        self.numbers: defaultdict[str, int] = defaultdict(count().__next__)
        self.known = pa.array([], pa.list_(pa.int32()))
        self.uses = np.zeros(0, np.int64)
        self.held_bytes = 0
        #: Rank of the token that two neighbouring tokens join to, by `left << RANK_BITS | right`.
        self.joins = {
            ranks[token[:cut]] << RANK_BITS | ranks[token[cut:]]: rank
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        }
        keys = np.array([*self.joins, 1 << 2 * RANK_BITS])
        order = np.argsort(keys)
        self.join_keys, self.join_ranks = keys[order], np.array([*self.joins.values(), -1])[order]
        self.byte_ranks = np.array([*(ranks[bytes([value])] for value in range(256)), GAP])
        firsts = self.byte_ranks[:, None] << RANK_BITS | self.byte_ranks
        self.byte_joins = np.array([self.joins.get(key, -1) for key in firsts.ravel().tolist()]).reshape(firsts.shape)

    def merge(self, pieces: list[bytes]) -> list[tuple[int, ...]]:
        """Token ids of each pre-token. All share one queue; gaps between them join with nothing."""
        sizes = np.array([len(piece) + 1 for piece in pieces])
        ends = np.cumsum(sizes)
        signs = np.full(ends[-1] + 1, 256)  # with a gap on both sides of every piece
        signs[np.delete(np.arange(len(signs)), [0, *ends])] = np.frombuffer(b"".join(pieces), np.uint8)
        ranks = np.append(self.byte_joins[signs[:-1], signs[1:]], -1)
        places = np.arange(len(signs))
        # Of the token that starts at a position, and of its pair with the next. Joint merges use NumPy views of the arrays.
        joint = sizes.max() <= SHORT_BYTES + 1
        links = [array("i", values.astype(np.int32).tobytes()) if joint else values.tolist() for values in (self.byte_ranks[signs], ranks, places + 1, places - 1)]
        tokens, pairs, after, before = links
        views = [np.frombuffer(values, np.int32) for values in links] if joint else []
        owners = np.repeat(np.arange(len(sizes) + 1, dtype=np.int32), [1, *sizes])

        waiting = np.argsort(ranks, kind="stable")
        waiting = waiting[np.searchsorted(ranks[waiting], 0) :]
        found, starts = np.unique(ranks[waiting], return_index=True)
        # Positions of waiting pairs by rank, a bitmap of the ranks in use in blocks of 256, and one of the blocks in use.
        buckets = {rank: part.tolist() for rank, part in zip(found.tolist(), np.split(waiting, starts[1:]), strict=True)} if len(found) else {}
        blocks: dict[int, int] = {}
        used = 0
        for rank in buckets:
            blocks[rank >> 8] = blocks.get(rank >> 8, 0) | 1 << (rank & 255)
            used |= 1 << (rank >> 8)

        def wait(rank: int, place: int) -> None:
            nonlocal used
            others = buckets.get(rank)
            if others:
                heappush(others, place)
            else:
                buckets[rank] = [place]
                blocks[rank >> 8] = blocks.get(rank >> 8, 0) | 1 << (rank & 255)
                used |= 1 << (rank >> 8)

        rank_of = self.joins.get
        while used:
            block = (used & -used).bit_length() - 1
            bits = blocks[block]
            rank = block << 8 | (bits & -bits).bit_length() - 1
            bucket, lowest = buckets[rank], rank
            if joint and len(bucket) >= MANY:
                at = np.sort(np.array(bucket, np.int32))
                at = at[views[1][at] == rank]
                first = np.diff(owners[at], prepend=-1) > 0
                buckets[rank] = bucket = at[~first].tolist()
                for new, place in self._join(views, at[first], rank):
                    wait(new, place)
                lowest = -1
            while bucket and lowest == rank:
                at = heappop(bucket)
                if pairs[at] != rank:
                    continue  # one of the two has merged with another token since
                middle, left = after[at], before[at]
                end = after[at] = after[middle]
                before[end] = at
                tokens[at], tokens[middle], pairs[middle] = rank, -1, -1
                for place, key in (left, tokens[left] << RANK_BITS | rank), (at, rank << RANK_BITS | tokens[end]):
                    new = pairs[place] = rank_of(key, -1)
                    if new >= 0:
                        lowest = min(lowest, new)
                        wait(new, place)
            if not bucket:
                blocks[block] &= ~(1 << (rank & 255))
                if not blocks[block]:
                    used &= ~(1 << block)

        made = np.array(tokens)
        left_over = (made >= 0) & (made != GAP)
        ids = made[left_over].tolist()
        cuts = np.cumsum(np.bincount(owners[left_over], minlength=len(sizes) + 1)).tolist()
        return [tuple(ids[start:end]) for start, end in pairwise(cuts)]

    def _join(self, views: list[np.ndarray], at: np.ndarray, rank: int) -> Iterable[tuple[int, int]]:
        """Join one pair in each of many pre-tokens; gives the rank and position of every pair that this makes."""
        tokens, pairs, after, before = views
        middle, left = after[at], before[at]
        end = after[middle]
        after[at], before[end] = end, at
        tokens[at], tokens[middle], pairs[middle] = rank, -1, -1
        keys = np.concatenate([tokens[left].astype(np.int64) << RANK_BITS | rank, rank << RANK_BITS | tokens[end].astype(np.int64)])
        found = np.searchsorted(self.join_keys, keys)
        ranks = np.where(self.join_keys[found] == keys, self.join_ranks[found], -1)
        places = np.concatenate([left, at])
        pairs[places] = ranks
        made = ranks >= 0
        return zip(ranks[made].tolist(), places[made].tolist())

    def _remember(self, pieces: list[str]) -> None:
        """Add the ids of new pre-tokens, merging about `MERGED_BYTES` at a time."""
        data = [piece.encode() for piece in pieces]
        made = [(self.ranks[piece],) if piece in self.ranks else () for piece in data]
        for is_long in (False, True):
            waiting = [at for at, ids in enumerate(made) if not ids and (len(data[at]) > SHORT_BYTES) == is_long]
            ends = np.cumsum([len(data[at]) for at in waiting])
            start = 0
            while start < len(waiting):
                done = ends[start - 1] if start else 0
                end = max(start + 1, int(np.searchsorted(ends, done + MERGED_BYTES, side="right")))
                for at, ids in zip(waiting[start:end], self.merge([data[at] for at in waiting[start:end]]), strict=True):
                    made[at] = ids
                start = end
        ends = np.cumsum([0, *map(len, made)]).astype(np.int32)
        ids = np.fromiter(chain.from_iterable(made), np.int32)
        self.known = pa.concat_arrays([self.known, pa.ListArray.from_arrays(pa.array(ends), pa.array(ids))])
        self.uses = np.append(self.uses, np.zeros(len(made), np.int64))
        self.held_bytes += sum(map(len, data)) + ENTRY_BYTES * len(data)

    def _forget(self) -> None:
        """Keep the half of the remembered pre-tokens that was met most often, without long ones."""
        names = list(self.numbers)
        kept = [at for at in np.argsort(-self.uses, kind="stable")[: len(names) // 2].tolist() if len(names[at]) <= REMEMBERED_CHARS]
        self.numbers = defaultdict(count(len(kept)).__next__, zip((names[at] for at in kept), count()))
        self.known, self.uses = self.known.take(pa.array(kept, pa.int32())), self.uses[kept] // 2
        self.held_bytes = sum(len(names[at].encode()) + ENTRY_BYTES for at in kept)

    def encode(self, texts: list[str]) -> pa.ListArray:
        """Token ids of every text."""
        if self.held_bytes > REMEMBERED_BYTES:
            self._forget()
        number_of = self.numbers.__getitem__
        split = [np.fromiter(map(number_of, split_pattern().findall(text)), np.int32) for text in texts]
        self._remember(list(islice(self.numbers, len(self.known), None)))
        pieces = np.concatenate(split)
        self.uses += np.bincount(pieces, minlength=len(self.uses))
        found = self.known.take(pa.array(pieces))
        ends = np.cumsum([0, *map(len, split)])
        return pa.ListArray.from_arrays(found.offsets.take(pa.array(ends)), found.values)

    def decode(self, lists: pa.ListArray) -> pa.BinaryArray:
        """The bytes that every list of token ids stands for, none for null."""
        made = self.tokens.take(lists.flatten())
        if made.null_count:
            raise KeyError("an id has no token")
        ends = np.cumsum([0, *pc.list_value_length(lists).fill_null(0).to_pylist()])
        _, offsets, data = made.buffers()
        starts = np.frombuffer(offsets, np.int32)[ends] if len(made) else ends.astype(np.int32)
        return pa.Array.from_buffers(pa.binary(), len(lists), [None, pa.py_buffer(starts), data])


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a file with one base64 token and rank per line."""
    lines = Path(path).read_bytes().splitlines()
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line)}


class SharedBpe:
    """A rank table sent once to every executor; its size is fixed by the vocabulary, not by the data."""

    _made: dict[int, ByteBpe] = {}

    def __init__(self, spark: SparkSession, rank_file: str) -> None:
        self.ranks: Broadcast[dict[bytes, int]] = spark.sparkContext.broadcast(read_ranks(rank_file))
        self.key = hash(rank_file)

    def get(self) -> ByteBpe:
        """The encoder of this Python worker, with what it remembers from earlier tasks."""
        if self.key not in SharedBpe._made:
            SharedBpe._made[self.key] = ByteBpe(self.ranks.value)
        return SharedBpe._made[self.key]


def encode_texts(df: DataFrame, bpe: SharedBpe, text: str = "text", ids: str = "token_ids", decoded: str | None = None) -> DataFrame:
    """`df` with the token ids of every whole text (array of int, empty for null).

    With a name for `decoded`, the same task also decodes the ids again, as `decode_ids` does. That saves a second
    Python worker with tables of its own.
    """
    columns = {ids: T.ArrayType(T.IntegerType())} | ({decoded: T.BinaryType()} if decoded else {})

    def encode(part: pa.RecordBatch) -> dict[str, pa.Array]:
        encoder = bpe.get()
        lists = encoder.encode([value or "" for value in part.column(text).to_pylist()])
        return {ids: lists} | ({decoded: encoder.decode(lists)} if decoded else {})

    return with_arrow_columns(df, text, columns, encode)


def decode_ids(df: DataFrame, bpe: SharedBpe, ids: str = "token_ids", decoded: str = "decoded") -> DataFrame:
    """`df` with the bytes that its token ids stand for (binary, empty for null)."""

    def decode(part: pa.RecordBatch) -> dict[str, pa.Array]:
        return {decoded: bpe.get().decode(part.column(ids))}

    return with_arrow_columns(df, ids, {decoded: T.BinaryType()}, decode)
