"""Byte-level BPE encoding and decoding of whole documents.

A worker splits each text by the vocabulary's split pattern and keeps the tokens
of the words it has seen. New words are encoded together by a recursive query in an
in-process DuckDB: every word is a row of token positions, neighbouring tokens join
the merge table, and each word contracts its leftmost pair of the lowest rank until no
pair joins. Decoding joins the tokens to the vocabulary and aggregates them in order.

The recursion takes one step for each merge of the longest word. Words of more than
``LONG_WORD`` bytes (runs of symbols, encoded files) would need thousands of steps over
long rows and are encoded by the tiktoken library instead, which merges in the same order.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import cached_property, lru_cache

import duckdb
import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfplan.llm.slices import text_slices
from shelfplan.llm.workspace import table
from shelfplan.session import ship_package

# Split pattern of the published vocabulary.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
LONG_WORD = 500
WORDS_PER_QUERY = 25_000
# Larger slices encode more new words in one query, so its fixed costs count less.
SLICE_BYTES = 4 << 20
# Words kept in memory, with and without a space before them: at most about 270 MB in a worker.
WORDS_KEPT = 1_200_000

ENCODE_SQL = """
WITH RECURSIVE parts(word, ids, best) AS (
    SELECT word, ids, 0::BIGINT FROM words
    UNION ALL
    (WITH pairs AS (
        SELECT word, unnest(generate_series(1, len(ids) - 1)) AS pos, unnest(ids[:-2]) AS l, unnest(ids[2:]) AS r
        FROM parts WHERE best IS NOT NULL AND len(ids) > 1),
    lowest AS (
        SELECT word, min((merged::BIGINT << 32) + pos) AS best
        FROM pairs JOIN merges ON pair = (l::BIGINT << 32) + r GROUP BY word)
    SELECT p.word,
           CASE WHEN b.best IS NULL THEN ids
                ELSE ids[:(b.best & 4294967295) - 1] || [(b.best >> 32)::INTEGER] || ids[(b.best & 4294967295) + 2:] END,
           b.best
    FROM parts p LEFT JOIN lowest b ON p.word = b.word WHERE p.best IS NOT NULL)
)
SELECT word, ids FROM parts WHERE best IS NULL ORDER BY word
"""

DECODE_SQL = """
SELECT row, array_to_string(list(token ORDER BY pos), '') AS text
FROM (SELECT row, unnest(ids) AS id, generate_subscripts(ids, 1) AS pos FROM sequences) JOIN vocabulary USING (id)
GROUP BY row ORDER BY row
"""


def read_ranks(text: bytes) -> dict[bytes, int]:
    """Token bytes and their ranks from a vocabulary file: a base64 token and its rank in each line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, text.splitlines()) if token}


def _lists(parts: list[bytes], numbers: np.ndarray | None = None) -> pa.Array:
    """An Arrow array of integer lists from little-endian 32-bit numbers; with ``numbers``, one of them for each byte."""
    ends = np.cumsum(np.fromiter(map(len, parts), dtype=np.int64, count=len(parts)))
    joined = b"".join(parts)
    values = np.frombuffer(joined, dtype="<i4") if numbers is None else numbers[np.frombuffer(joined, dtype=np.uint8)]
    offsets = np.concatenate([[0], ends // 4 if numbers is None else ends]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


class WordCodec:
    """Encodes words and decodes token sequences with a DuckDB held by this process."""

    def __init__(self, vocabulary: bytes):
        self.ranks = read_ranks(vocabulary)
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.byte_ids = np.array([self.ranks[bytes([b])] for b in range(256)], dtype="<i4")
        merges = [((self.ranks[t[:i]] << 32) + self.ranks[t[i:]], rank) for t, rank in self.ranks.items()
                  for i in range(1, len(t)) if t[:i] in self.ranks and t[i:] in self.ranks]
        self.db = duckdb.connect(config={"threads": 1})
        self._load("merges", pair=pa.array([m[0] for m in merges], pa.int64()),
                   merged=pa.array([m[1] for m in merges], pa.int32()))
        self._load("vocabulary", id=pa.array(self.ranks.values(), pa.int32()),
                   token=pa.array([t.decode("latin-1") for t in self.ranks]))
        # Token ids of each word and the bytes that they decode to.
        self.known: dict[str, tuple[bytes, bytes]] = {}
        self.known_after_space: dict[str, tuple[bytes, bytes]] = {}

    def _load(self, name: str, **columns: pa.Array) -> None:
        self.db.register("loading", pa.table(columns))
        self.db.execute(f"CREATE OR REPLACE TABLE {name} AS SELECT * FROM loading")
        self.db.unregister("loading")

    @cached_property
    def _library(self) -> tiktoken.Encoding:
        return tiktoken.Encoding("words", pat_str=SPLIT_PATTERN, mergeable_ranks=self.ranks, special_tokens={})

    def encode_words(self, words: list[str]) -> dict[str, bytes]:
        """Token ids of each word, as little-endian 32-bit numbers."""
        found, rest = {}, []
        for word in words:
            data = word.encode()
            if data in self.ranks:
                found[word] = self.ranks[data].to_bytes(4, "little")
            elif len(data) > LONG_WORD:
                found[word] = np.array(self._library.encode_ordinary(word), dtype="<i4").tobytes()
            else:
                rest.append((word, data))
        for start in range(0, len(rest), WORDS_PER_QUERY):
            some = rest[start:start + WORDS_PER_QUERY]
            self._load("words", word=pa.array(range(len(some)), pa.int32()), ids=_lists([data for _, data in some], self.byte_ids))
            ids = self.db.sql(ENCODE_SQL).to_arrow_table()["ids"].combine_chunks()
            data, ends = ids.flatten().to_numpy().astype("<i4").tobytes(), np.cumsum(ids.value_lengths().to_numpy()) * 4
            found.update(zip((word for word, _ in some), (data[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist()))))
        return found

    def decode(self, sequences: list[bytes]) -> list[bytes]:
        """The bytes of each token sequence."""
        self._load("sequences", row=pa.array(range(len(sequences)), pa.int32()), ids=_lists(sequences))
        rows = self.db.sql(DECODE_SQL).to_arrow_table()
        texts = [b""] * len(sequences)
        for row, text in zip(rows["row"].to_pylist(), rows["text"].to_pylist()):
            texts[row] = text.encode("latin-1")
        return texts

    def learn(self, words: set[str], words_after_space: set[str]) -> None:
        """Encode and decode words not met before; ``words_after_space`` lack their leading space."""
        words, words_after_space = words - self.known.keys(), words_after_space - self.known_after_space.keys()
        parts = {w: self.split(w) for w in words}
        parts_after_space = {w: [" " + w] if w.isalpha() else self.split(" " + w) for w in words_after_space}
        ids = self.encode_words(list({p for split in (parts, parts_after_space) for ps in split.values() for p in ps}))
        for known, split in ((self.known, parts), (self.known_after_space, parts_after_space)):
            new = [ids[ps[0]] if len(ps) == 1 else b"".join([ids[p] for p in ps]) for ps in split.values()]
            if new:
                known.update(zip(split, zip(new, self.decode(new))))

    def forget(self, words_kept: int) -> None:
        """Bound the memory: the first words met, mostly the frequent ones, are kept to save time."""
        for known, other in ((self.known_after_space, self.known), (self.known, self.known_after_space)):
            for _ in range(min(len(known) - words_kept // 2, len(known) + len(other) - words_kept)):
                known.popitem()


# A cut at a space is a cut of the split pattern too, unless more white space is beside it.
BESIDE_SPACE = re.compile(r" \s|\s | $")


def round_trip(codec: WordCodec, texts: list[str], words_kept: int | None = None) -> Iterator[tuple[bytes, bytes]]:
    """Token ids of each text and the bytes that they decode to."""
    cut = [(codec.split(t), []) if BESIDE_SPACE.search(t) else ((w := t.split(" "))[:1], w[1:]) for t in texts]
    codec.learn(set().union(*(a for a, _ in cut)), set().union(*(b for _, b in cut)))
    for first, after_space in cut:
        ids, decoded = zip(*map(codec.known.__getitem__, first), *map(codec.known_after_space.__getitem__, after_space))
        yield b"".join(ids), b"".join(decoded)
    codec.forget(words_kept or WORDS_KEPT)


@lru_cache(maxsize=1)
def _codec(vocabulary: bytes) -> WordCodec:
    return WordCodec(vocabulary)


def encode_documents(docs: DataFrame, vocabulary_path: str | None = None, id_col: str = "doc_id",
                     text_col: str = "text", words_kept: int = WORDS_KEPT, slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """Rows (doc_id, ids, decoded), one per input row: token ids and the UTF-8 bytes they decode to.

    ``vocabulary_path`` names a rank file; by default the 50k vocabulary in the folder
    that the environment variable TOKENIZER_DIR names. A null or empty text has no
    tokens. Ids may be null or repeat; other columns are not read. Fewer ``words_kept`` and smaller
    slices take less of a worker's memory and more time.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), "rb") as f:
        vocabulary = spark.sparkContext.broadcast(f.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(vocabulary.value)
        for rows in text_slices(batches, 1, slice_bytes):
            ids, decoded = zip(*round_trip(codec, [t or "" for t in rows.column(1).to_pylist()], words_kept))
            yield pa.RecordBatch.from_arrays([rows.column(0), _lists(list(ids)), pa.array(decoded, pa.binary())],
                                             ["doc_id", "ids", "decoded"])

    kind = dict(docs.dtypes)[id_col]
    return (docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
            .mapInArrow(encode, f"doc_id {kind}, ids array<int>, decoded binary"))


def with_digests(encoded: DataFrame) -> DataFrame:
    """Rows (doc_id, n_tokens, ids_sha256, decoded_sha256, ids); the digests are of the ids in decimal and of the decoded bytes."""
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"), "ids")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token digests of every document."""
    return with_digests(encode_documents(table(spark, folder, "documents"))).drop("ids")
