"""The corpus pipeline stage by stage, with clashing columns, odd and empty rows. All texts and keys are made up."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from ledgerlight.llm import language_id, repeated_spans

CLASHING = "key int, spans string, removed string, kept string, n_words int, base_spans string, node string, _text string, block int"


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(["ta", "re", "in", "on", "é", "sh", "el", "mo"]) for _ in range(rng.randint(1, 4))) for _ in range(words))


PASSAGE = prose(1, 52)


def rows() -> list[tuple]:
    texts = {0: None, 1: "", 2: "too short", 3: prose(3, 200), 4: prose(3, 200), 5: prose(3, 200) + " more", 6: prose(6, 120)}
    texts |= {10 + i: f"{prose(10 + i, 80)}\n{PASSAGE}\n{prose(30 + i, 70)}" for i in range(4)}
    texts |= {20: prose(20, 90) + " password = hunter2hunter2 " + prose(21, 30), 21: prose(40, 30_000)}
    return [(k, t, "en", "made-up" if k % 2 else None, len(t or "")) for k, t in texts.items()]


@pytest.fixture(scope="module")
def docs(spark):
    plain = spark.createDataFrame(rows(), "doc_id long, text string, lang string, source string, n_chars long")
    return plain.selectExpr("*", *[f"cast(7 as {c.split()[1]}) as {c.split()[0]}" for c in CLASHING.split(", ")])


def test_stages(spark, docs):
    columns, left, now = docs.columns, {}, docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        now = spark.createDataFrame(stage(spark, now, "").collect(), docs.schema)
        assert now.columns == columns
        found = now.collect()
        assert all(r.spans == "7" and r.key == 7 and r.n_chars == len(r.text) for r in found)
        left[name] = {r.doc_id: r.text for r in found}
    texts = {r[0]: r[1] for r in rows()}
    assert set(left["quality"]) == set(texts) - {0, 1, 2}
    assert set(left["near_duplicates"]) == set(left["quality"]) - {4, 5}
    for key, text in left["repeated_passages"].items():
        assert text == (texts[key].replace(PASSAGE, "") if 10 <= key < 14 else texts[key]) or (PASSAGE[5:-5] not in text and 10 <= key < 14)
    assert "hunter2" not in left["secrets"][20] and "hunter2" in left["repeated_passages"][20]
    places = corpus_pipeline.packed(spark, now, "").collect()
    assert {r.doc_id for r in places} == set(left["secrets"])
    assert sum(r.length for r in places if r.doc_id == 21) > 4096


@pytest.mark.parametrize("stage", [s for _, s in corpus_pipeline.STAGES])
def test_stages_on_no_documents(spark, docs, stage):
    assert stage(spark, docs.where("false"), "").collect() == []


def test_shorter_passages(spark, docs):
    """Runs of bytes covered by strings of another length, against a plain search."""
    span, texts = 90, {r[0]: (r[1] or "").encode() for r in rows() if r[0] != 21}
    seen: dict[bytes, int] = {}
    for text in texts.values():
        for i in range(len(text) - span + 1):
            seen[text[i : i + span]] = seen.get(text[i : i + span], 0) + 1
    expected = {}
    for key, text in texts.items():
        spans = []
        for i in range(len(text) - span + 1):
            if seen[text[i : i + span]] > 1:
                if spans and i <= spans[-1][1]:
                    spans[-1] = (spans[-1][0], i + span)
                else:
                    spans.append((i, i + span))
        if spans:
            expected[key] = spans
    found = repeated_spans.repeated_spans(docs.where("doc_id <> 21"), span=span).collect()
    assert {r.doc_id: [tuple(s) for s in r.spans] for r in found} == expected


def test_languages_without_labels(docs):
    from pyspark.sql import functions as F

    network = language_id.fit_language_model(docs.where("false"), F.lit(True), required=False)
    assert language_id.predict_language(docs.where("false"), network).collect() == []
    assert {r.lang_pred for r in language_id.predict_language(docs.select("doc_id", "text"), network).collect()} == {"und"}
