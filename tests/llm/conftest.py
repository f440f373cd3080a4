"""Small made-up document tables for the corpus operators."""

from __future__ import annotations

import random

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long, word string, row int, bucket string, label string"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from texts: with columns whose names the operators also use inside."""
    def make(texts, ids=None, sources=None, langs=None):
        ids = ids or range(len(texts))
        rows = [(i, t, (langs or ["en"] * len(texts))[k], (sources or ["s"] * len(texts))[k], len(t or ""), "w", 1, "b", "l")
                for k, (i, t) in enumerate(zip(ids, texts))]
        return spark.createDataFrame(rows, DOCS).repartition(3)
    return make


@pytest.fixture
def prose():
    """Seeded made-up prose."""
    chance = random.Random(5)
    names = ["".join(chance.choice("aeioulnrst") for _ in range(chance.randint(2, 8))) for _ in range(400)]
    return lambda n: " ".join(chance.choice(names) for _ in range(n))


ODD_TEXTS = [None, "", " \t\n", "one", "two words", "same text again", "same text again", "ß é 漢字 🙂 \u00a0 x", "x" * 30_000, "a b " * 20_000]


@pytest.fixture
def odd_docs(make_docs):
    """Null, empty, tiny and very long texts, repeated rows, a null id and null columns."""
    ids = [None, *range(1, len(ODD_TEXTS) - 1), 1]
    return make_docs(ODD_TEXTS, ids, [None] + ["s"] * (len(ODD_TEXTS) - 1), [None] + ["en"] * (len(ODD_TEXTS) - 1))
