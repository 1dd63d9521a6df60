"""Language identification that also labels the spans of mixed-language texts.

Every word is scored in every language by the letter trigrams it consists of. The script of its first
letter narrows the candidates to languages that are written in it. The Viterbi algorithm then finds the best
labelling of all words, where each change of language costs a penalty, so single odd words don't split a span.

The model counts trigrams in hashed buckets on a sample of labelled documents, at most about
`per_language` of each language, chosen by a hash of the text. Its size depends on the number of
languages only. Texts that are null or have no letter are `und`, with score 0 and no spans; without any
labelled text every document is.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curbtally.llm.frames import parts_of, with_arrow_columns

UNKNOWN = "und"
TRIGRAM_BITS = 16
BUCKETS = 1 << TRIGRAM_BITS
#: First code points of Unicode ranges by script: Latin, Greek, Cyrillic, Armenian, Hebrew, Arabic, Indic scripts by block, Thai and
#: neighbours, Georgian, Hangul, other, Greek and Latin additions, signs and kana, Han, Hangul, other.
SCRIPT_STARTS = np.array([0x0, 0x370, 0x400, 0x530, 0x590, 0x600, 0x900, *range(0x980, 0xE00, 0x80), 0xE00, 0x10A0, 0x1100, 0x1200, 0x1E00, 0x1F00, 0x2000, 0x3040, 0x3400, 0xAC00, 0xD7B0])
LATIN_ADDITIONS, GREEK_ADDITIONS = (int(np.searchsorted(SCRIPT_STARTS, start)) for start in (0x1E00, 0x1F00))
SCRIPTS = len(SCRIPT_STARTS)
#: Characters scored at a time, times languages.
CELLS = 1 << 24


@cache
def _letters() -> np.ndarray:
    """The lower-case code of every letter, 0 for all other code points."""
    return np.array([ord(low) if (sign := chr(code)).isalpha() and len(low := sign.lower()) == 1 else (code if chr(code).isalpha() else 0) for code in range(0x110000)], np.uint32)


def _scripts(codes: np.ndarray) -> np.ndarray:
    found = np.searchsorted(SCRIPT_STARTS, codes, side="right") - 1
    return np.where(found == LATIN_ADDITIONS, 0, np.where(found == GREEK_ADDITIONS, 1, found))


class _Words:
    """The words (runs of letters) of several texts: trigram buckets of their letters, scripts and places."""

    def __init__(self, texts: list[str]) -> None:
        codes = np.frombuffer(" ".join([*texts, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
        letters = np.concatenate([np.zeros(1, np.uint32), _letters()[codes], np.zeros(1, np.uint32)])
        self.at = np.flatnonzero(letters[1:-1])
        before, here, after = (letters[self.at + shift].astype(np.uint32) for shift in range(3))
        mixed = (before * np.uint32(0x9E3779B1)) ^ (here * np.uint32(0x85EBCA77) + np.uint32(0x27D4EB2F)) ^ (after * np.uint32(0xC2B2AE3D) << np.uint32(1))
        mixed = (mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
        self.buckets = mixed >> np.uint32(32 - TRIGRAM_BITS)
        self.starts = np.flatnonzero(before == 0)
        self.scripts = _scripts(here[self.starts])
        self.lengths = np.diff(self.starts, append=len(self.at))
        self.text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
        self.bounds = np.searchsorted(self.at[self.starts] if len(self.at) else self.at, self.text_starts)


def fit_languages(df: DataFrame, text: str = "text", lang: str = "lang", per_language: int = 5_000) -> "LanguageModel":
    """A model from the rows with a language and a text."""
    labelled = df.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text is not null and lang is not null")
    sizes = labelled.groupBy("lang").count().select("lang", (F.lit(float(per_language)) / F.col("count")).alias("share"))
    chance = F.pmod(F.xxhash64("text"), F.lit(1_000_003)) / 1_000_003
    # As small as the model itself, one row per language; texts stay where they are.
    sample = labelled.join(F.broadcast(sizes), "lang").where(chance < F.col("share")).select("text", "lang")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts_of(batches, "text"):
            texts, langs = part.column("text").to_pylist(), part.column("lang").to_pylist()
            for one in sorted(set(langs)):
                words = _Words([text for text, its in zip(texts, langs, strict=True) if its == one])
                found = np.concatenate([np.bincount(words.buckets, minlength=BUCKETS), np.bincount(words.scripts, minlength=SCRIPTS)])
                used = np.flatnonzero(found)
                yield pa.RecordBatch.from_arrays([pa.array([one] * len(used), pa.string()), pa.array(used), pa.array(found[used])], names=["lang", "bucket", "n"])

    counts = sample.mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    return LanguageModel(counts.column("lang").to_pylist(), counts.column("bucket").to_numpy(), counts.column("n").to_numpy())


class LanguageModel:
    """Log-probabilities of trigram buckets, and the scripts in use, per language."""

    def __init__(self, langs: list[str], buckets: np.ndarray, counts: np.ndarray) -> None:
        self.langs = sorted(set(langs))
        table = np.zeros((BUCKETS + SCRIPTS, len(self.langs)))
        if self.langs:
            table[buckets, np.searchsorted(self.langs, langs)] = counts
        trigrams, scripts = table[:BUCKETS] + 0.1, table[BUCKETS:]
        self.scores = np.log(trigrams / trigrams.sum(axis=0)).astype(np.float32)
        #: A language is written in a script that at least one in a hundred of its words starts with.
        self.written = scripts >= 0.01 * np.maximum(scripts.sum(axis=0), 1)
        self.written |= ~self.written.any(axis=1, keepdims=True)

    def label(self, words: _Words, penalty: float) -> np.ndarray:
        """The language number of every word on the best path of its text."""
        scores = np.add.reduceat(self.scores[words.buckets], words.starts, axis=0)
        scores[~self.written[words.scripts]] -= 1e4
        counts = np.diff(words.bounds)
        longest = np.argsort(-counts, kind="stable")
        firsts, active = words.bounds[:-1][longest], np.searchsorted(-counts[longest], -np.arange(counts.max()), side="left")
        switched, origin = np.zeros(scores.shape, bool), np.zeros(len(scores), np.int16)
        best = scores[firsts[: active[0]]]
        finals = np.zeros(len(counts), np.int64)
        # One word of every text that is long enough at a time.
        for step in range(1, len(active)):
            finals[active[step] : active[step - 1]] = best[active[step] :].argmax(axis=1)
            best, at = best[: active[step]], firsts[: active[step]] + step
            top = best.argmax(axis=1)
            change = (best[np.arange(len(top)), top] - penalty)[:, None]
            switched[at], origin[at] = change > best, top
            best = np.maximum(best, change) + scores[at]
        finals[: active[-1]] = best.argmax(axis=1)
        labels = np.zeros(len(scores), np.int16)
        for step in range(len(active) - 1, -1, -1):
            at, state = firsts[: active[step]] + step, finals[: active[step]]
            labels[at] = state
            finals[: active[step]] = np.where(switched[at, state], origin[at], state)
        return labels


SPANS = T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType()), T.StructField("lang", T.StringType())]))


def with_languages(df: DataFrame, model: LanguageModel, text: str = "text", penalty: float = 12.0) -> DataFrame:
    """`df` with `lang_pred` (most letters), `score` (its share of the letters) and `lang_spans` (characters, end exclusive)."""
    shared = df.sparkSession.sparkContext.broadcast(model)

    def describe(texts: list[str]) -> Iterator[tuple[str, float, list[dict]]]:
        known, words = shared.value, _Words(texts)
        if not len(words.at) or not known.langs:
            yield from ((UNKNOWN, 0.0, []) for _ in texts)
            return
        labels = known.label(words, penalty)
        opens, ends = words.at[words.starts], words.at[words.starts + words.lengths - 1] + 1
        for row, (low, high) in enumerate(zip(words.bounds[:-1], words.bounds[1:], strict=True)):
            if low == high:
                yield UNKNOWN, 0.0, []
                continue
            own, letters = labels[low:high], words.lengths[low:high]
            shares = np.bincount(own, weights=letters, minlength=len(known.langs)) / letters.sum()
            firsts = low + np.flatnonzero(np.diff(own, prepend=-1))
            lasts = np.append(firsts[1:], high) - 1
            start = words.text_starts[row]
            spans = [{"start": int(opens[a] - start), "end": int(ends[b] - start), "lang": known.langs[labels[a]]} for a, b in zip(firsts, lasts, strict=True)]
            yield known.langs[int(shares.argmax())], float(shares.max()), spans

    def add(part: pa.RecordBatch) -> dict[str, pa.Array]:
        texts = [value or "" for value in part.column(text).to_pylist()]
        made, row, size = [], 0, CELLS // max(1, len(shared.value.langs))
        while row < len(texts):
            end, total = row, 0
            while end < len(texts) and (end == row or total + len(texts[end]) <= size):
                total += len(texts[end])
                end += 1
            made += describe(texts[row:end])
            row = end
        langs, scores, spans = zip(*made, strict=True)
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("lang", pa.string())]))
        return {"lang_pred": pa.array(langs, pa.string()), "score": pa.array(scores, pa.float64()), "lang_spans": pa.array(spans, kind)}

    return with_arrow_columns(df, text, {"lang_pred": T.StringType(), "score": T.DoubleType(), "lang_spans": SPANS}, add)
