"""Near-duplicates, fingerprints and repeated passages against brute force. All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from curbtally.llm import components, near_duplicates
from curbtally.llm.components import connected_components
from curbtally.llm.fingerprints import edit_sensitivity, near_pairs, with_fingerprints
from curbtally.llm.frames import written
from curbtally.llm.near_duplicates import candidate_pairs, drop_near_duplicates, near_duplicate_groups, rare_shingles
from curbtally.llm.repeated_passages import without_repeats


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Odd texts, exact copies, near copies with few and with many changed words."""
    draw = random.Random(11)
    word = lambda: "".join(draw.choices("abcdefghij", k=4))
    made: list[str | None] = [None, "", "  \n", "one two", "One  TWO", "one two three", "x" * 5_000]
    for size in (60, 300):
        base = [word() for _ in range(size)]
        made += [" ".join(base)] * 3
        for changes in (1, 1, 2, 2, 3, 3, 4, 5, 8):
            copy = base.copy()
            for _ in range(changes):
                copy[draw.randrange(size)] = word()
            made.append(" ".join(copy))
    return made + [" ".join(word() for _ in range(200)) for _ in range(10)]


def _shingles(text: str | None) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return frozenset(tuple(words[at : at + 5]) for at in range(max(1, len(words) - 4))) if words else frozenset()


def test_groups_equal_all_pairs(spark, texts):
    df = spark.createDataFrame([(at, text, "extra") for at, text in enumerate(texts)], "doc_id long, text string, id string")
    sets, group = [_shingles(text) for text in texts], list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if one == high else one for one in group]
    rows = near_duplicate_groups(df).collect()
    assert {row["doc_id"]: (row["n_shingles"], row["component_id"], row["kept"]) for row in rows} == {
        at: (len(sets[at]), group[at], group[at] == at) for at in range(len(texts))
    }
    left = drop_near_duplicates(df)
    assert left.columns == df.columns and left.count() == len(set(group))
    assert near_duplicate_groups(df.limit(0)).count() == 0


def test_no_table_that_grows_by_keys_or_shingles_is_broadcast(spark, texts, monkeypatch):
    plans = {}

    def watched(df, purpose):
        plans[purpose] = plans.get(purpose, "") + df._jdf.queryExecution().executedPlan().toString()
        return written(df, purpose)

    monkeypatch.setattr(near_duplicates, "written", watched)
    monkeypatch.setattr(components, "written", watched)
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for name, find in (("result", near_duplicate_groups), ("left", drop_near_duplicates)):
        plans[name] = find(df)._jdf.queryExecution().executedPlan().toString()
    assert {"shared-keys", "shingle-sets", "near-links", "near-groups", "rare-shingles", "components", "result", "left"} <= set(plans)
    assert [purpose for purpose, plan in plans.items() if "Broadcast" in plan] == []


def _pairs(spark, sets: dict[int, set[int]], group=lambda one: one) -> set[tuple[int, int]]:
    rows = [(at, group(at), list(items)) for at, items in sets.items()]
    found = candidate_pairs(rare_shingles(spark.createDataFrame(rows, "id long, group long, shingles array<long>"))).collect()
    assert all(row["group"] != row["other"] for row in found)
    pairs = [tuple(sorted((row["id"], row["hub"]))) for row in found]
    assert len(pairs) == len(set(pairs))
    return set(pairs)


def test_rare_shingles_find_every_link(spark):
    draw = random.Random(8)
    sets = {0: {1}, 1: {1}, 2: {1, 2}}
    for family in range(6):
        base = range(1_000 * family, 1_000 * family + draw.choice((7, 20, 90)))
        for _ in range(25):
            kept = set(draw.sample(base, k=len(base) - draw.randrange(len(base) // 5 + 1)))
            sets[len(sets)] = kept | {draw.randrange(10_000, 10_030) for _ in range(draw.randrange(len(base) // 8 + 1))}
    linked = {(a, b) for b in sets for a in range(b) if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])}
    assert len(linked) > 300
    assert linked <= _pairs(spark, sets)
    halves = lambda one: one % 2
    assert {(a, b) for a, b in linked if halves(a) != halves(b)} <= _pairs(spark, sets, halves)


def test_a_shared_passage_alone_pairs_nothing(spark):
    """Documents that have just under 85 % in common, all of it one passage, are never compared."""
    passage = set(range(1_000))
    sets = {at: passage | set(range(10_000 + 200 * at, 10_090 + 200 * at + at % 7)) for at in range(300)}
    assert 84 * 1_180 < 100 * len(passage) < 85 * 1_180
    assert _pairs(spark, sets) == set()


def test_long_chains_become_one_component(spark):
    links = spark.createDataFrame([(at, at + 1) for at in range(40)] + [(90, 80), (80, 90), (5, 5)], "a long, b long")
    found = {row["id"]: row["component"] for row in connected_components(links, "a", "b").collect()}
    assert found == {at: 0 for at in range(41)} | {80: 80, 90: 80}


def test_fingerprints(spark, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    prints = {row["doc_id"]: row["fingerprint"] for row in with_fingerprints(df).collect()}
    same = {}
    for at, text in enumerate(texts):
        assert same.setdefault(text or "", prints[at]) == prints[at]
    for row in near_pairs(df).collect():
        a, b = _shingles(texts[row["doc_id"]]), _shingles(texts[row["near_id"]])
        assert row["jaccard"] == pytest.approx(len(a & b) / len(a | b))
    rows = {row["doc_id"]: row for row in edit_sensitivity(df.repartition(5)).collect()}
    assert len(rows) == len(texts) and all(rows[at]["n_chars"] == len(text or "") for at, text in enumerate(texts))
    long_ones = [row for row in rows.values() if row["n_chars"] > 900]
    assert sum(row["near_edited"] for row in long_ones) > 0.3 * len(long_ones)
    for at, row in rows.items():
        text, after = texts[at] or "", texts[at - 1] or ""
        cut = len(text) - len(text) // 3
        for kind, other in (("edited", text[:cut] + after[: len(text) - cut]), ("next", after)):
            a, b = _shingles(text), _shingles(other)
            exact = len(a & b) / len(a | b) if a | b else 1.0
            assert row[f"jaccard_{kind}"] == pytest.approx(exact)
            # 128 values: five standard deviations are 0.22.
            assert abs(row[f"near_{kind}"] - exact) < 0.23


def test_repeated_bytes_equal_brute_force(spark):
    draw = random.Random(5)
    letters = lambda n: "".join(draw.choices("abcdé ", k=n))
    passage, length = letters(700), 400
    made = [None, "", "short", passage, letters(300) + passage + letters(50), letters(20) + passage[100:650], "ab" * 600, letters(2_000)]
    made += [passage[:350] + letters(100), letters(10) + passage[:398] + "€", made[7][:1_000] + letters(500), "z" * 401, "z" * 399]
    data = [(text or "").encode() for text in made]
    counts = Counter(text[at : at + length] for text in data for at in range(len(text) - length + 1))
    df = spark.createDataFrame(list(enumerate(made)), "doc_id long, text string")
    for row in without_repeats(df).collect():
        text = data[row["doc_id"]]
        gone = bytearray(len(text))
        for at in range(len(text) - length + 1):
            if counts[text[at : at + length]] > 1:
                gone[at : at + length] = b"\x01" * length
        kept = bytes(code for code, out in zip(text, gone, strict=True) if not out)
        runs = len(re.findall(b"\x01+", bytes(gone)))
        assert (row["n_bytes"], row["n_removed"], row["n_spans"], bytes(row["kept_bytes"])) == (len(text), sum(gone), runs, kept)
    assert without_repeats(df.limit(0)).count() == 0
