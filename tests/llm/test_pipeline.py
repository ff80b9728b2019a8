"""Every stage of the pipeline on a few made-up documents with further columns whose names the stages use themselves."""

from __future__ import annotations

import pytest

import corpus_pipeline

CLASHING = ["spans", "items", "hits", "lang_pred", "kept_id", "kept", "component_id", "host"]
STORY = "the old station stood by the river and nobody had seen a train there for years until one cold morning in march"
# Made up for the test: a copy, a near copy with one word more, an address, a null and an empty text.
TEXTS = [STORY, STORY, STORY + " again", "Please write to someone@example.org about the film we all saw last week", None, ""]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1], ids=[name for name, _ in corpus_pipeline.STAGES[:-1]])
def test_stage_keeps_other_columns(spark, sf0001, name, stage):
    rows = [(i, t, "en", "web", 0, *(f"{c} {i}" for c in CLASHING)) for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, "
                                 + ", ".join(f"{c} string" for c in CLASHING))
    out = stage(spark, docs, sf0001)
    assert out.columns == docs.columns
    kept = {r.doc_id: r for r in out.collect()}
    assert all(r[c] == f"{c} {i}" for i, r in kept.items() for c in CLASHING)
    gone = {"languages": {4, 5}, "near copies": {1, 2}}.get(name, set())
    assert kept.keys() == set(range(len(TEXTS))) - gone
    assert ("someone@" in kept[3].text) == (name != "personal data")


def test_tokens_decode_back_to_the_texts(spark, sf0001):
    docs = spark.createDataFrame([(i, t, "en", "web", 0, 1) for i, t in enumerate(TEXTS)],
                                 "doc_id long, text string, lang string, source string, n_chars long, tokens int")
    out = {r.doc_id: r for r in corpus_pipeline.STAGES[-1][1](spark, docs, sf0001).collect()}
    assert all(out[i].text == (t or "") and bool(out[i].ids) == bool(t) for i, t in enumerate(TEXTS))
