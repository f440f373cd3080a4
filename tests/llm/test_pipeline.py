"""The corpus pipeline from raw documents to tokens."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline
from shelfplan.llm import decontaminate
from shelfplan.llm.workspace import table

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


def test_all_stages_over_a_small_folder(spark, sf0001):
    docs = {r.doc_id: r.text for r in table(spark, sf0001, "documents").collect()}
    tokens = {r.doc_id: r for r in corpus_pipeline.run(spark, sf0001).collect()}
    assert 0 < len(tokens) < len(docs) and tokens.keys() <= docs.keys()
    assert all(r.n_tokens == len(r.ids) for r in tokens.values())
    items = decontaminate.question_and_answer(table(spark, sf0001, "benchmark"))
    found = {r.doc_id for r in decontaminate.find_items(table(spark, sf0001, "documents"), items).collect()}
    assert found and not found & tokens.keys()
    kept = [docs[i] for i in tokens]
    assert len(set(kept)) == len(kept)
