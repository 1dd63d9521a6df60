"""Quality rules, secrets, personal data, mixing and the pipeline. Credentials and addresses are made up."""

from __future__ import annotations

import random
import string

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from curbtally.llm.mixing import draw_mix, mix_sources
from curbtally.llm.personal_data import personal_data, sanitise
from curbtally.llm.quality_rules import judge_quality, keep_good
from curbtally.llm.secret_scan import dismissal_limit, redact_secrets, with_secrets

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def documents(spark):
    """Plain prose of two sources, with junk, nulls, empty texts and one very long text."""
    draw = random.Random(2)
    sentence = lambda n: " ".join("".join(draw.choices("aeioulnrst", k=draw.randint(2, 9))) for _ in range(n)).capitalize() + "."
    rows = [(at, " ".join(sentence(9) for _ in range(draw.randint(4, 60))), "en", "ab"[at % 2]) for at in range(300)]
    rows += [(900, "buy $$$ " * 1 + " ".join(f"{word}$$$" for word in sentence(80).split()), "en", "a"), (901, None, None, None), (902, "", "en", "b")]
    rows += [(903, " ".join(sentence(9) for _ in range(3_000)), "en", None), (904, "same words here again and again ok " * 9, "en", "a")]
    return spark.createDataFrame([(*row, len(row[1] or "")) for row in rows], SCHEMA)


def test_quality_keeps_prose_and_drops_junk(documents):
    found = {row["doc_id"]: row for row in judge_quality(documents).collect()}
    assert len(found) == documents.count()
    assert sum(found[at]["kept"] for at in range(300)) == 300 and found[903]["kept"]
    assert not found[900]["base_failed"] and not found[900]["kept"]
    assert all(found[at]["base_failed"] for at in (901, 902, 904))
    assert found[904]["n_repeat_words"] == found[904]["n_words"] == 63
    assert keep_good(documents).count() == 301
    assert judge_quality(documents.limit(0)).count() == 0


def test_secrets_by_pattern_and_by_randomness(spark):
    draw = random.Random(4)
    random_one = "".join(draw.choices(string.ascii_letters + string.digits, k=48))
    texts = ["é Token: 'abcd1234' and secret=short", f"see {random_one} there", "AKIA" + "A1" * 6, "f" * 31, "0f" * 16, None, ""]
    texts += [f"the_file_of_the_year_{at}_is_in_the_folder" for at in range(50)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    rows = with_secrets(df, dismissal_limit(df)).orderBy("doc_id").collect()
    spans = [[(span["kind"], span["start"], span["end"]) for span in row["secrets"]] for row in rows]
    assert spans[:7] == [[("assign", 2, 18)], [("random", 4, 52)], [("access", 0, 16)], [], [("hex", 0, 32)], [], []]
    assert not any(spans[7:])
    assert [row["text"] for row in redact_secrets(df).orderBy("doc_id").collect()][:2] == ["é [assign]' and secret=short", "see [random] there"]
    assert dismissal_limit(df.limit(0)) == float("inf")


def test_personal_data_and_terms_that_disclose_it(spark):
    texts = [f"note {word} Wendelin at w.k@example.org {word}" for word in ("red", "blue", "green", "grey")]
    texts += [f"plain text number {at} at home" for at in range(40)]
    texts += ["4111 1111-1111 1111 and 4111111111111112", "1.2.3.4.5.6.7.256 +1 (555) 010-9999", None, ""]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {row["doc_id"]: [(span["kind"], texts[row["doc_id"]][span["start"] : span["end"]]) for span in row["spans"]] for row in personal_data(df).collect()}
    assert ("email", "w.k@example.org") in found[0] and ("term", "Wendelin") in found[0] and ("term", "red") not in found[0]
    assert not any(found[at] for at in range(4, 44))
    assert found[44] == [("card", "4111 1111-1111 1111")] and found[45] == [("ip", "1.2.3.4"), ("phone", "+1 (555) 010-9999")]
    assert sanitise(df).where("doc_id = 45").first()["text"] == "[ip].5.6.7.256 [phone]"


def test_terms_far_from_an_entity_disclose_it(spark):
    """Names at the far end of a text count; words of one text and its near copies don't. All texts are made up."""
    filler = lambda word: f"{word} " * 60
    signed = "with kind regards and many thanks for all the help " * 3 + "w.k@example.org"
    texts = [f"{word} Wendelin wrote: {filler(word)} {signed}" for word in ("red", "blue", "green", "grey")]
    texts += [f"unusual words {filler('same')} {changed} {filler('same')} o.p@example.org" for changed in ("one", "two", "three", "four")]
    texts += [f"plain text number {at}, {signed[:-15]}" for at in range(60)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    for row in personal_data(df).collect():
        text = texts[row["doc_id"]]
        terms = [text[span["start"] : span["end"]] for span in row["spans"] if span["kind"] == "term"]
        assert terms == (["Wendelin", "wrote"] if row["doc_id"] < 4 else []), text


def test_mix_meets_targets_exactly(documents):
    rows = mix_sources(documents).toPandas()
    by_source = rows.groupby("source", dropna=False).agg(taken=("taken", "sum"), target=("target", "first"), size=("size", "sum"))
    assert (by_source["target"] - by_source["taken"]).between(0, 1).all()
    assert (rows["taken"] <= 3 * rows["size"]).all()
    assert by_source["target"].sum() == pytest.approx(min(rows["size"].sum(), 3 * rows["size"].sum()))
    again = mix_sources(documents.repartition(7)).toPandas()
    assert rows.sort_values("doc_id")["taken"].tolist() == again.sort_values("doc_id")["taken"].tolist()
    words = draw_mix(documents).select(F.sum(F.size(F.array_remove(F.split("text", r"\s+"), "")))).first()[0]
    assert words == rows["taken"].sum()


def test_pipeline_runs_end_to_end(spark, documents, scratch_dir):
    documents.write.parquet(f"{scratch_dir}/documents.parquet")
    out = corpus_pipeline.run(spark, scratch_dir)
    assert out.where("not exact").count() == 0
    assert out.where("doc_id in (900, 901, 902, 904)").count() == 0 and out.count() > 100


def test_an_empty_table_passes_the_pipeline(spark, documents, scratch_dir):
    documents.limit(0).write.parquet(f"{scratch_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch_dir).count() == 0
