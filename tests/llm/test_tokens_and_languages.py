"""Byte-level BPE, token rollups, language identification. All texts are made up for the tests."""

from __future__ import annotations

import os
import random
from heapq import heappop

import pytest
import tiktoken
from pyspark.sql import functions as F

from curbtally.llm import byte_bpe
from curbtally.llm.byte_bpe import ByteBpe, SharedBpe, decode_ids, encode_texts, read_ranks
from curbtally.llm.language_id import fit_languages, with_languages
from curbtally.llm.token_rollups import TOTALS, commit_batch, current_totals, revised, signed

# The split pattern that belongs to the public rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
COUNTS = "source string, lang string, tokenizer string, n_tokens long"


@pytest.fixture(scope="module")
def rank_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_ids_equal_tiktoken_and_decode_back(spark, rank_file):
    draw = random.Random(7)
    texts = [None, "", " ", "it's  they'll\n\n x", "naïve 東京   ½ 12 !!", "a" * 30_001, "".join(draw.choices("abcdeth é\n'", k=9_000))]
    texts += ["repeated row"] * 3
    df = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    bpe = SharedBpe(spark, rank_file)
    rows = decode_ids(encode_texts(df, bpe), bpe).collect()
    known = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=read_ranks(rank_file), special_tokens={})
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row["id"]] or ""
        assert list(row["token_ids"]) == known.encode_ordinary(text)
        assert bytes(row["decoded"]) == text.encode()
    assert encode_texts(df.limit(0), bpe).count() == 0


def test_equal_ranks_merge_from_the_left():
    letters = {bytes([code]): code for code in range(256)}
    bpe = ByteBpe(letters | {b"aa": 256, b"ab": 257, b"aab": 258})
    assert bpe.merge([b"aaa"]) == [(256, 97)]
    assert bpe.merge([b"aaab", b"b", b"aaa"]) == [(256, 257), (98,), (256, 97)]


def test_many_pretokens_join_in_one_step(rank_file, monkeypatch):
    pieces = [b"qz" * times for times in range(1, 21)] * 50
    bpe = ByteBpe({bytes([code]): code for code in range(256)} | {b"qz": 256})
    taken = []
    monkeypatch.setattr(byte_bpe, "heappop", lambda bucket: taken.append(1) or heappop(bucket))
    assert bpe.merge(pieces) == [(256,) * (len(piece) // 2) for piece in pieces]
    assert len(taken) < 20
    ranks, draw = read_ranks(rank_file), random.Random(5)
    known = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    words = ["".join(draw.choices("aeinrst", k=draw.randint(1, 70))) for _ in range(3_000)]
    assert ByteBpe(ranks).encode(words).to_pylist() == known.encode_ordinary_batch(words)


def test_ids_stay_right_when_remembered_pretokens_are_dropped(rank_file, monkeypatch):
    monkeypatch.setattr(byte_bpe, "REMEMBERED_BYTES", 20_000)
    ranks = read_ranks(rank_file)
    known = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    bpe, draw = ByteBpe(ranks), random.Random(9)
    for _ in range(20):
        texts = ["".join(draw.choices("aet' .,!\x01\x1c\x85é東1\n", k=300)) for _ in range(5)] + ["a" * draw.randint(1, 90)]
        assert bpe.encode(texts).to_pylist() == known.encode_ordinary_batch(texts)
        assert len(bpe.numbers) == len(bpe.known) < 1_000


def test_rollup_equals_a_recount(spark, scratch_dir):
    first = spark.createDataFrame([("a", "en", "v1", 5), ("a", "en", "v1", 7), (None, None, "v1", None), ("b", "fr", "v1", 2)], COUNTS)
    assert current_totals(spark, scratch_dir).count() == 0
    assert commit_batch(spark, scratch_dir, "day 1/2 *", signed(first, 1))
    assert not commit_batch(spark, scratch_dir, "day 1/2 *", signed(first, 1))
    after = spark.createDataFrame([("a", "en", "v2", 6)], COUNTS)
    assert commit_batch(spark, scratch_dir, "2", revised(first.where("n_tokens = 7"), after))
    assert commit_batch(spark, scratch_dir, "3", signed(first.where("source = 'b'"), -1))
    # A table without a commit marker doesn't count.
    spark.createDataFrame([("a", "en", "v1", 1, 99)], TOTALS).write.parquet(f"{scratch_dir}/batches/batch=4/stopped")
    assert {tuple(row) for row in current_totals(spark, scratch_dir).collect()} == {("a", "en", "v1", 1, 5), ("a", "en", "v2", 1, 6), (None, None, "v1", 1, 0)}


def test_snapshots_keep_totals_and_bound_what_is_read(spark, scratch_dir):
    one = signed(spark.createDataFrame([("a", "en", "v1", 5)], COUNTS), 1)
    for at in range(6):
        assert commit_batch(spark, scratch_dir, str(at), one if at != 3 else one.limit(0), compact_after=2)
        assert not commit_batch(spark, scratch_dir, "0", one)
        added = at + 1 - (at >= 3)
        totals = current_totals(spark, scratch_dir)
        assert [tuple(row) for row in totals.collect()] == [("a", "en", "v1", added, 5 * added)]
        assert len({path.rsplit("/", 1)[0] for path in totals.inputFiles()}) <= 3
    # A snapshot without a commit marker is not read.
    spark.createDataFrame([("a", "en", "v1", 1, 99)], TOTALS).write.parquet(f"{scratch_dir}/snapshots/{9:012d}-stopped/totals")
    assert current_totals(spark, scratch_dir).first()["n_tokens"] == 25


def test_languages_of_held_out_and_mixed_texts(spark):
    draw = random.Random(3)
    roots = {"aa": ["ka", "lo", "mi"], "bb": ["ster", "ung", "zeh"], "ru": ["пра", "вда", "что"]}
    text = lambda lang, n: " ".join("".join(draw.choices(roots[lang], k=3)) for _ in range(n))
    rows = [(text(lang, 40), lang) for lang in roots for _ in range(20)] + [(None, "aa"), ("", "bb"), ("words", None)]
    model = fit_languages(spark.createDataFrame(rows, "text string, lang string"))
    head, tail = text("aa", 30), text("bb", 50)
    tests = [(text(lang, 10), lang) for lang in roots] + [(f"{head} {tail}", "bb"), (None, "und"), ("12 !", "und"), ("правда", "ru")]
    found = with_languages(spark.createDataFrame(tests, "text string, lang string"), model).collect()
    assert [row["lang_pred"] for row in found] == [lang for _, lang in tests]
    assert all(0 <= row["score"] <= 1 for row in found)
    spans = [tuple(span) for span in found[3]["lang_spans"]]
    assert spans == [(0, len(head), "aa"), (len(head) + 1, len(head) + 1 + len(tail), "bb")]
    untrained = fit_languages(spark.createDataFrame([], "text string, lang string"))
    assert with_languages(spark.createDataFrame(tests, "text string, lang string"), untrained).where(F.col("lang_pred") != "und").count() == 0
