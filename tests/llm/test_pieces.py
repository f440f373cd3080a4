"""Piece ids and decoded texts against the sentencepiece library."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece

from shelfplan.llm import pieces

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE)


@pytest.fixture(scope="module")
def library(model_file):
    return sentencepiece.SentencePieceProcessor(model_file=model_file)


@pytest.fixture(scope="module")
def codec(model_file):
    return pieces.PieceCodec.read(model_file)


def made_up_texts(library, count):
    """Made-up texts: joined pieces, runs of spaces and signs, rare characters."""
    chance = random.Random(1)
    known = [library.id_to_piece(i).replace("▁", " ") for i in range(259, library.get_piece_size())]
    kinds = [
        lambda: "".join(chance.choices(known, k=chance.randint(0, 60))),
        lambda: "".join(chance.choices("ab  ▁=\n\t.e漢字🙂é́\x00", k=chance.randint(0, 200))),
        lambda: " " * chance.randint(0, 100) + chance.choice(["", "a", "1", "\n"]) + "=" * chance.randint(0, 300),
        lambda: "".join(chr(chance.choice([chance.randint(1, 0x24f), chance.randint(0x3000, 0x9fff)])) for _ in range(50)),
        lambda: "".join(chance.choices("etaoinsh", k=chance.randint(0, 400)))]
    return [chance.choice(kinds)() for _ in range(count)]


def test_texts_of_any_kind(codec, library):
    texts = made_up_texts(library, 2_000) + [" " * 5_000, "x" * 30_000, "the" * 9_000, "a b " * 5_000]
    for text, ids in zip(texts, codec.encode(pa.array(texts))):
        want = library.encode(text, add_bos=True, add_eos=True)
        assert np.frombuffer(ids, "<i4").tolist() == want
        assert codec.decode(ids) == library.decode(want).encode()


def test_any_ids_decode_as_in_the_library(codec, library):
    chance = random.Random(2)
    for _ in range(2_000):
        ids = [chance.choice([chance.randint(0, 260), chance.randint(0, 31_999)]) for _ in range(chance.randint(0, 12))]
        assert codec.decode(np.array(ids, "<i4").tobytes()) == library.decode(ids).encode()


def test_words_that_are_not_kept(codec, library, monkeypatch):
    monkeypatch.setattr(pieces, "WORDS_KEPT", 5)
    monkeypatch.setattr(pieces, "SYMBOLS_AT_ONCE", 40)
    codec.known.clear()
    texts = made_up_texts(library, 50)
    for _ in range(2):
        want = [np.array(library.encode(t, add_bos=True, add_eos=True), "<i4").tobytes() for t in texts]
        assert codec.encode(pa.array(texts)) == want and len(codec.known) <= 5


def test_documents(odd_docs, library):
    want = sorted((r.doc_id or -1, library.encode(r.text or "", add_bos=True, add_eos=True), (r.text or "")) for r in odd_docs.collect())
    found = pieces.encode_documents(odd_docs).collect()
    assert sorted((r.doc_id or -1, np.frombuffer(r.ids, "<i4").tolist(), r.decoded.decode()) for r in found) == want
    assert pieces.encode_documents(odd_docs.limit(0)).count() == 0


def test_digests_of_a_folder(spark, odd_docs, library, tmp_path):
    import hashlib
    odd_docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = {(r.doc_id, r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in pieces.document_pieces(spark, str(tmp_path)).collect()}
    want = set()
    for r in odd_docs.collect():
        ids = library.encode(r.text or "", add_bos=True, add_eos=True)
        want.add((r.doc_id, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
                  hashlib.sha256(library.decode(ids).encode()).hexdigest()))
    assert found == want
