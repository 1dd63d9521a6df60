"""Word shingles of whole Arrow string columns, hashed in vectorised numpy.

A word is a run of bytes other than space, tab and the other ASCII line and page breaks. A shingle is
five words in a row; a text of one to four words has one shingle, its whole word sequence. Words are
hashed from their bytes by a random table and powers of an odd base, so every step is an array
operation over many texts at once. Texts are taken in slices of about `SLICE_BYTES`, which bounds the
memory of a task whatever the Arrow batch holds; a single longer text is one slice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
SLICE_BYTES = 1 << 20

_random = np.random.default_rng(20_240_501)
_BYTE_CODES = _random.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_SPACES = np.zeros(256, dtype=bool)
_SPACES[[0x20, *range(0x09, 0x0E)]] = True
_BYTE_CODES[_SPACES] = 0
_FOLDED_CODES = _BYTE_CODES.copy()
_FOLDED_CODES[ord("A") : ord("Z") + 1] = _BYTE_CODES[ord("a") : ord("z") + 1]
_BASE = np.uint64(0x9E3779B97F4A7C15)
_WORD_BASES = _random.integers(1, 2**63, SHINGLE_WORDS, dtype=np.uint64) | np.uint64(1)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, UTF-8 bytes, offsets of each text in them) for runs of rows of about `size` bytes; null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data_buffer or b"", dtype=np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, side="right")) - 1)
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def word_hashes(data: np.ndarray, offsets: np.ndarray, fold_case: bool) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word in order, and the index of each text's first word (with the total at the end)."""
    inside = ~_SPACES[data]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    firsts = offsets[:-1][offsets[:-1] < offsets[1:]]
    opens[firsts] = inside[firsts]
    starts = np.flatnonzero(opens)
    bounds = np.searchsorted(starts, offsets)
    if not len(starts):
        return np.zeros(0, np.uint64), bounds
    lengths = np.diff(starts, append=len(data))
    powers = np.full(int(lengths.max()), _BASE)
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    within = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
    codes = (_FOLDED_CODES if fold_case else _BYTE_CODES)[data[starts[0] :]] * powers[within]
    return mix(np.add.reduceat(codes, starts - starts[0])), bounds


def shingle_hashes(data: np.ndarray, offsets: np.ndarray, fold_case: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every shingle, repeats included, and the index of each text's first shingle (with the total)."""
    words, bounds = word_hashes(data, offsets, fold_case)
    counts = np.diff(bounds)
    shingles = np.maximum(counts - SHINGLE_WORDS + 1, np.minimum(counts, 1))
    ends = np.concatenate([[0], np.cumsum(shingles)])
    first = np.arange(ends[-1]) + np.repeat(bounds[:-1] - ends[:-1], shingles)
    last = np.repeat(bounds[1:], shingles)
    hashes = np.zeros(len(first), np.uint64)
    for place, base in enumerate(_WORD_BASES):
        at = first + place
        there = at < last
        hashes += np.where(there, words[np.where(there, at, 0)] * base, np.uint64(0)) if len(words) else np.uint64(0)
    return mix(hashes), ends


class MinHasher:
    """Minimum hashes of shingle sets under many universal hash permutations `a * x + b` of 32-bit values."""

    def __init__(self, permutations: int, seed: int) -> None:
        draw = np.random.default_rng(seed)
        self.factors = draw.integers(0, 2**32, permutations, dtype=np.uint32) | np.uint32(1)
        self.shifts = draw.integers(0, 2**32, permutations, dtype=np.uint32)

    def __call__(self, hashes: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """One row of minima per text; a text without shingles gets the largest value everywhere."""
        minima = np.full((len(ends) - 1, len(self.factors)), 2**32 - 1, np.uint32)
        filled = np.flatnonzero(np.diff(ends))
        if len(filled):
            values, starts = (hashes >> np.uint64(32)).astype(np.uint32), ends[filled]
            buffer = np.empty_like(values)
            for place, (factor, shift) in enumerate(zip(self.factors, self.shifts, strict=True)):
                np.multiply(values, factor, out=buffer)
                buffer += shift
                minima[filled, place] = np.minimum.reduceat(buffer, starts)
        return minima
