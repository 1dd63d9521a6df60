"""Repairs against a search through all edits. All conversations are made up for the tests."""

from __future__ import annotations

import random
import re
from hashlib import sha256
from heapq import heappop, heappush

from curbtally.llm.conversations import repair_conversations, summarise_repairs

SCHEMA = "conv_id long, turn long, role string, text string"
SOUND = re.compile("(s?(ua)+)?")


def searched(rows):
    """Cheapest edits, then least letters, by trying every edit in order of cost and letters."""
    rows = sorted(((turn, role if role is not None else " ", text if text is not None else " ") for turn, role, text in rows), key=lambda row: (row[0] is not None, row))
    faults, seen = [], set()
    for _, role, text in rows:
        visible = text.rstrip(" \t\n\v\f\r")
        faults.append("blank" if not visible else "duplicate" if (role, text) in seen else "truncated" if visible[-1] not in ".!?" else None)
        seen.add((role, text))
    queue, done = [(0, "", 0, "", ())], set()
    while queue:
        cost, letters, at, roles, out = heappop(queue)
        if at == len(rows) and SOUND.fullmatch(roles):
            break
        if (at, roles) in done or not any(SOUND.fullmatch(roles + tail) for tail in ("", "a", "ua")):
            continue
        done.add((at, roles))
        if len(roles) < 2 * len(rows) + 2:
            for role in ("user", "assistant"):
                heappush(queue, (cost + 2, letters + "I", at, roles + role[0], (*out, f"{role}:")))
        if at < len(rows):
            _, role, text = rows[at]
            heappush(queue, (cost + 3, letters + "D", at + 1, roles, out))
            if faults[at] in (None, "truncated"):
                extra = int(faults[at] == "truncated")
                heappush(queue, (cost + extra, letters + "K", at + 1, roles + (role[:1] or "-"), (*out, f"{role}:{text}")))
                for new in ("user", "assistant"):
                    heappush(queue, (cost + 2 + extra, letters + "R", at + 1, roles + new[0], (*out, f"{new}:{text}")))
    numbers = [turn for turn, _, _ in rows if turn is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    return (gaps, *(faults.count(kind) for kind in ("blank", "duplicate", "truncated")), illegal, cost, letters, sha256("\n".join(out).encode()).hexdigest())


def repaired(spark, conversations):
    rows = [(key, *row) for key, turns in conversations.items() for row in turns]
    random.Random(1).shuffle(rows)
    return {row[0]: tuple(row)[1:] for row in summarise_repairs(repair_conversations(spark.createDataFrame(rows, SCHEMA))).collect()}


def test_repairs_equal_a_search(spark):
    draw = random.Random(11)
    roles = ["user", "assistant", "user", "assistant", "system", None, "", "tool"]
    texts = ["Yes.", "No!", "And so", "", None, " \n", "é. ", "Why?", "One.", "Two.", "Three.", "Four."]
    conversations = {
        key: [(draw.choice((None, 0, 1, 2, 3, 5, 8)), draw.choice(roles[: draw.choice((2, 5, 8))]), draw.choice(texts)) for _ in range(draw.randint(1, 7))]
        for key in range(400)
    }
    conversations[900] = [(0, "system", "Rules.")]
    conversations[901] = [(None, None, None)]
    found = repaired(spark, conversations)
    assert found.keys() == conversations.keys()
    for key, turns in conversations.items():
        assert found[key] == searched(turns), turns


def test_long_conversations_are_repaired_in_one_piece(spark):
    """Over many settled stretches, the sum of the parts' costs is the cost of the whole."""
    draw = random.Random(12)
    sound = [(at, ("user", "assistant")[at % 2], f"Turn {at}.") for at in range(5_000)]
    lost = [row for row in sound if row[0] % 500 != 250]
    short = [(at, draw.choice(("user", "assistant")), f"Turn {at}" + draw.choice(("", ".", "."))) for at in range(70)]
    found = repaired(spark, {1: sound, 2: lost, 3: short, 4: [(1, "user", "x" * 3_000_000 + ".")]})
    assert found[1][:7] == (0, 0, 0, 0, 0, 0, "K" * 5_000)
    assert found[1][7] == sha256("\n".join(f"{role}:{text}" for _, role, text in sound).encode()).hexdigest()
    assert found[2][:6] == (10, 0, 0, 0, 10, 20) and found[2][6].count("I") == 10 and len(found[2][6]) == 5_000
    assert found[3] == searched(short)
    assert found[4][5:7] == (2, "KI")


def test_edits_give_the_repaired_turns(spark):
    turns = [(7, 0, "assistant", "Hello."), (7, 1, "tool", "Go on"), (7, 1, "tool", "Go on")]
    df = spark.createDataFrame([(*row, "x") for row in turns], f"{SCHEMA}, place string")
    rows = repair_conversations(df).orderBy("place").collect()
    assert [(row["role"], row["text"], row["edit"], row["fault"], row["cost"]) for row in rows] == [
        ("user", "", "I", None, 2), ("assistant", "Hello.", "K", None, 0), ("tool", "Go on", "D", "truncated", 3), ("tool", "Go on", "D", "duplicate", 3)]
    assert summarise_repairs(repair_conversations(df.limit(0))).count() == 0
