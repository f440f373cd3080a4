"""Token ids against the tiktoken library, and exact round trips."""

from __future__ import annotations

import os
import random

import pytest
import tiktoken

from shelfplan.llm import bpe

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


@pytest.fixture(scope="module")
def vocabulary():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY_FILE), "rb") as f:
        return f.read()


@pytest.fixture(scope="module")
def library(vocabulary):
    return tiktoken.Encoding("test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=bpe.read_ranks(vocabulary), special_tokens={})


def test_ids_equal_the_library_and_decode_back(odd_docs, make_docs, library, prose):
    chance = random.Random(3)
    marks = " \n\t  .,'’s'll 've!?0123 \u00a0\u2003éß漢🙂<|endoftext|>"
    texts = ["".join(chance.choice(marks) if chance.random() < 0.4 else prose(1) for _ in range(60)) for _ in range(200)]
    texts += ["  two  spaces ", "a\n b", "a \nb", "\n\n x", "it's I'LL", "end ", "=" * 3_000, "ab" * 700]
    for docs in (make_docs(texts), odd_docs):
        want = sorted((r.doc_id or -1, library.encode_ordinary(r.text or ""), (r.text or "").encode()) for r in docs.collect())
        got = sorted((r.doc_id or -1, r.ids, bytes(r.decoded)) for r in bpe.encode_documents(docs).collect())
        assert got == want


def test_forgetting_words_changes_nothing(vocabulary, library, prose, monkeypatch):
    monkeypatch.setattr(bpe, "WORDS_KEPT", 10)
    codec = bpe.WordCodec(vocabulary)
    for _ in range(3):
        text = prose(200)
        (ids, decoded), = bpe.round_trip(codec, [text])
        assert decoded == text.encode() and len(ids) == 4 * len(library.encode_ordinary(text))


def test_words_after_a_space_take_the_room_that_others_leave():
    codec = bpe.WordCodec.__new__(bpe.WordCodec)
    codec.known, codec.known_after_space = {"a": (b"", b"")}, {str(i): (b"", b"") for i in range(20)}
    codec.forget(10)
    assert (len(codec.known), len(codec.known_after_space)) == (1, 9)
