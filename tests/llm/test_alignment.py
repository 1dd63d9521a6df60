"""Alignment against a token-by-token walk. All texts are made up for the tests."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from curbtally.llm import alignment
from curbtally.llm.alignment import TokenPair, align_tokens


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def walked(files, texts):
    """Counts and groups of each text, moving on in whichever tokenizer is behind."""
    a_tokens, b_tokens = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    a_tokens.encode_special_tokens = True
    letters = alignment._byte_letters()
    linked, found = Counter(), []
    for text in texts:
        links, groups = [], []
        if text:
            a = [(token, bytes(map(letters.get, a_tokens.id_to_token(token)))) for token in a_tokens.encode(f" {text}", add_special_tokens=False).ids]
            pieces = [(token, b_tokens.id_to_piece(token)) for token in b_tokens.encode(text)]
            b = [(token, bytes([int(piece[3:5], 16)]) if b_tokens.is_byte(token) else piece.replace("▁", " ").encode()) for token, piece in pieces]
        if not text or any(b"".join(data for _, data in every) != f" {text}".encode() for every in (a, b)):
            found.append((0, 0, [], ""))
            continue
        at, ends, group = [0, 0], [len(a[0][1]), len(b[0][1])], ([a[0][0]], [b[0][0]])
        while True:
            links.append((a[at[0]][0], b[at[1]][0]))
            behind = [side for side in (0, 1) if ends[side] == min(ends)]
            if len(behind) == 2:
                groups.append("|".join(",".join(map(str, ids)) for ids in group))
                group = ([], [])
            for side in behind:
                at[side] += 1
                if at[side] < len((a, b)[side]):
                    token, data = (a, b)[side][at[side]]
                    ends[side] += len(data)
                    group[side].append(token)
            if at[0] == len(a) and at[1] == len(b):
                break
        linked.update(links)
        found.append((len(a), len(b), links, ";".join(groups)))
    top = Counter()
    for (_, b), n in linked.items():
        top[b] = max(top[b], n)
    return [
        (n_a, n_b, groups.count(";") + bool(groups), len(links), sum(linked[link] == top[link[1]] for link in links), sum(linked[link] for link in links), groups)
        for n_a, n_b, links, groups in found
    ]


@pytest.mark.parametrize("buffered_links", [200, 1 << 22])
def test_alignment_equals_a_walk(spark, files, buffered_links, monkeypatch):
    monkeypatch.setattr(alignment, "MERGED_RUNS", 3)
    draw = random.Random(9)
    texts = [None, "", " ", "a", "é", "東京 x", "▁ piece sign", "<|endoftext|> </s> <unk>", "a\x00b\tc\n\n d", "ab" * 4_000, " lead and trail  "] + ["the same text, again."] * 40
    texts += [" ".join("".join(draw.choices("aeinrst", k=draw.randint(1, 9))) for _ in range(30)) for _ in range(150)]
    df = spark.createDataFrame([(at // 2, text, 1) for at, text in enumerate(texts)], "doc_id int, text string, n_a int").repartition(3)
    columns = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]
    found = align_tokens(df, TokenPair(spark, *files), buffered_links=buffered_links)
    assert Counter(map(tuple, found.select(columns).collect())) == Counter(walked(files, texts))
    assert align_tokens(df.limit(0), TokenPair(spark, *files)).count() == 0
    assert align_tokens(df.where("text is null or text = ''"), TokenPair(spark, *files)).where("count_sum = 0 and groups = ''").count() == 2
