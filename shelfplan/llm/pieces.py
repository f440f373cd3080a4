"""SentencePiece encoding and decoding of whole documents in vectorised merge rounds.

A text starts with a space and every space becomes the mark ``▁``. A word is a run of marks
with what follows it; no piece reaches from one word into the next. The symbols of many words
lie in one flat array. Each round finds the best-ranked pair of every word, merges its
occurrences from the left in all words at once and closes the gaps; words without a pair
leave the array, and the rounds end when none is left. Characters that are no pieces become
their UTF-8 bytes.

The order of merges is that of a queue which always takes the best pair of a word, the
leftmost of equals. So a round merges several places of a word only up to the first one
that gives rise to a pair as good as the present one.
"""

from __future__ import annotations

import codecs
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfplan.llm.slices import text_slices
from shelfplan.llm.workspace import table
from shelfplan.session import ship_package

MODEL_FILE = "piece_bpe_32k.model"
MARK = "▁"
SPACES = re.compile(f"[ {MARK}]{{2,}}")
ODD_SPACES = f"^ |  |{MARK}"
NEVER = np.iinfo(np.int32).max
WORDS_KEPT = 300_000
LONGEST_KEPT = 32
SYMBOLS_AT_ONCE = 1 << 20

# Every byte that is not part of a character becomes one replacement character.
codecs.register_error("each_byte", lambda e: ("�", e.start + 1))


def _lookup(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Values of the wanted keys, -1 where a key is not among the sorted ``keys``."""
    place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[place] == wanted, values[place], -1)


def _gather(flat: np.ndarray, sizes: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The wanted parts of ``flat`` one after the other; ``sizes`` are those of all its parts."""
    starts, lengths = np.cumsum(sizes) - sizes, sizes[wanted]
    before = np.cumsum(lengths) - lengths
    return flat[np.repeat(starts[wanted] - before, lengths) + np.arange(lengths.sum())]


def _table(entries: dict[int, int]) -> tuple[np.ndarray, np.ndarray]:
    keys = np.array(sorted(entries), dtype=np.int64)
    return keys, np.array([entries[k] for k in keys.tolist()], dtype=np.int32)


@dataclass
class PieceCodec:
    """Encodes words and decodes ids by the tables of one vocabulary.

    A symbol is a piece or a single character inside one. ``pairs`` maps two neighbouring
    symbols to the symbol that they merge to, ``inside`` tells which characters stand side
    by side in some piece, and ``rank`` orders the symbols by score.
    """

    symbol_of_char: np.ndarray
    pairs: tuple[np.ndarray, np.ndarray]
    inside: tuple[np.ndarray, np.ndarray]
    rank: np.ndarray
    id_of_symbol: np.ndarray
    id_of_byte: np.ndarray
    text_of_ids: np.ndarray
    text_sizes: np.ndarray
    ends: tuple[int, int]
    unmarked: frozenset[int]
    longest_space: int = 0
    known: dict[str, bytes] = field(default_factory=dict)

    @staticmethod
    def read(model_file: str) -> PieceCodec:
        """The tables of a BPE model whose text normalisation changes nothing but spaces."""
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        id_of_byte = np.zeros(256, dtype=np.int32)
        texts, ids = [], {}
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                id_of_byte[int(piece[1:-1], 16)] = i
                texts.append(bytes([int(piece[1:-1], 16)]))
            elif model.is_control(i) or model.is_unknown(i):
                texts.append(b"" if model.is_control(i) else " ⁇ ".encode())
            else:
                ids[piece] = i
                texts.append(piece.replace(MARK, " ").encode())
        symbols = list(ids) + sorted({c for p in ids for c in p} - ids.keys())
        number = {s: k for k, s in enumerate(symbols)}
        score = np.array([model.get_score(ids[s]) if s in ids else -np.inf for s in symbols])
        rank = np.unique(-score, return_inverse=True)[1].astype(np.int32)
        width = len(symbols)
        pairs = {number[p[:i]] * width + number[p[i:]]: number[p] for p in ids for i in range(1, len(p))
                 if p[:i] in number and p[i:] in number}
        inside = {number[a] * width + number[b]: 1 for p in ids for a, b in zip(p, p[1:])}
        symbol_of_char = np.full(0x110000, -1, dtype=np.int32)
        for s in symbols:
            if len(s) == 1:
                symbol_of_char[ord(s)] = number[s]
        codec = PieceCodec(symbol_of_char, _table(pairs), _table(inside), rank,
                           np.array([ids.get(s, -1) for s in symbols], dtype=np.int32), id_of_byte,
                           np.frombuffer(b"".join(texts), dtype=np.uint8), np.array([len(t) for t in texts], dtype=np.int64),
                           (model.bos_id(), model.eos_id()), frozenset({model.unk_id(), int(id_of_byte[32])}))
        spaces = [p for p in ids if len(p) > 1 and not p.strip(MARK)]
        longest = max(spaces, key=len, default="")
        if longest and {rank[number[p]] for p in spaces} == {max(rank[k] for k in pairs.values())}:
            twice = np.frombuffer(codec.encode_words([(longest * 2)[1:]])[0], dtype="<i4")
            if twice.tolist() == [ids[longest]] * 2:
                codec.longest_space = len(longest)
        return codec

    def _merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The symbol that each pair merges to, or -1."""
        known = (left >= 0) & (right >= 0)
        return np.where(known, _lookup(*self.pairs, left.astype(np.int64) * len(self.rank) + right), -1)

    def _ranks(self, merged: np.ndarray) -> np.ndarray:
        return np.where(merged >= 0, self.rank[merged], NEVER)

    def merge(self, symbols: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Symbols after all merges, -2 where a symbol went into the one before it.

        ``last`` marks the last symbol of each word.
        """
        done = np.full(len(symbols), -2, dtype=np.int32)
        place = np.arange(len(symbols))
        merged = np.full(len(symbols), -1, dtype=np.int32)
        inner = np.flatnonzero(~last)
        merged[inner] = self._merged(symbols[inner], symbols[inner + 1])
        rank = self._ranks(merged)
        while len(symbols):
            starts = np.concatenate([[0], np.flatnonzero(last)[:-1] + 1])
            sizes = np.diff(np.append(starts, len(symbols)))
            best = np.minimum.reduceat(rank, starts)
            if best.max() == NEVER:
                stays = np.repeat(best < NEVER, sizes)
                done[place[~stays]] = symbols[~stays]
                symbols, last, place, merged, rank = (a[stays] for a in (symbols, last, place, merged, rank))
                sizes, best = sizes[best < NEVER], best[best < NEVER]
                if not len(symbols):
                    break
            word = np.repeat(np.arange(len(sizes)), sizes)
            at = np.flatnonzero(rank == best[word])
            first = np.append(True, np.diff(at) != 1)
            at = at[(at - np.maximum.accumulate(np.where(first, at, 0))) % 2 == 0]
            at = self._until_better(at, symbols, last, merged, best, word)
            symbols[at] = merged[at]
            last[at] = last[at + 1]
            stays = np.ones(len(symbols), dtype=bool)
            stays[at + 1] = False
            at = np.cumsum(stays)[at] - 1
            symbols, last, place, merged, rank = (a[stays] for a in (symbols, last, place, merged, rank))
            merged[at] = -1
            changed = np.concatenate([at, at[at > 0] - 1])
            changed = changed[~last[changed]]
            merged[changed] = self._merged(symbols[changed], symbols[changed + 1])
            rank[at] = NEVER
            rank[changed] = self._ranks(merged[changed])
        return done

    def _until_better(self, at, symbols, last, merged, best, word):
        """Of the places to merge, those of each word up to the first that makes a pair as good as the present one."""
        count = np.bincount(word[at], minlength=len(best))
        several = count[word[at]] > 1
        if not several.any():
            return at
        check = at[several]
        after = np.minimum(check + 2, len(symbols) - 1)
        right = np.where(last[check + 1], -1, symbols[after])
        beside = np.append(False, np.diff(check) == 2)
        left = np.where(beside, merged[np.maximum(check - 2, 0)], symbols[np.maximum(check - 1, 0)])
        left = np.where((check == 0) | last[np.maximum(check - 1, 0)], -1, left)
        better = np.minimum(self._ranks(self._merged(left, merged[check])),
                            self._ranks(self._merged(merged[check], right))) <= best[word[check]]
        before = np.cumsum(better) - better
        first = np.append(True, np.diff(word[check]) != 0)
        before -= np.maximum.accumulate(np.where(first, before, 0))
        keep = np.ones(len(at), dtype=bool)
        keep[several] = before == 0
        return at[keep]

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of each word, as little-endian 32-bit numbers; the mark at its start is left out of a word."""
        chars = np.frombuffer((MARK + MARK.join(words)).encode("utf-32-le"), dtype="<u4")
        ends = np.cumsum([len(w) + 1 for w in words])
        symbols = self.symbol_of_char[chars]
        last = np.ones(len(chars), dtype=bool)
        last[:-1] = (symbols[:-1] < 0) | (symbols[1:] < 0) | (
            _lookup(*self.inside, symbols[:-1].astype(np.int64) * len(self.rank) + symbols[1:]) < 0)
        last[ends - 1] = True
        done = self.merge(symbols, last)
        ids = np.where(done >= 0, self.id_of_symbol[done], done)
        sizes = (ids != -2).astype(np.int64)
        unknown = np.flatnonzero(ids == -1)
        in_bytes = [chr(c).encode() for c in chars[unknown].tolist()]
        sizes[unknown] = [len(b) for b in in_bytes]
        flat = np.repeat(ids, sizes).astype("<i4")
        if in_bytes:
            flat[flat == -1] = self.id_of_byte[np.frombuffer(b"".join(in_bytes), dtype=np.uint8)]
        data, borders = flat.tobytes(), [0, *(4 * np.cumsum(sizes)[ends - 1]).tolist()]
        return [data[a:b] for a, b in zip(borders, borders[1:])]

    def parted(self, text: str) -> str:
        """The text with one space before each word but the first, and marks for all other spaces.

        A long run of spaces merges from the left into the longest pieces of spaces, so these
        are words of their own.
        """
        def run(found: re.Match) -> str:
            own = (len(found[0]) - 1) // self.longest_space if self.longest_space else 0
            return (" " + MARK * (self.longest_space - 1)) * own + " " + MARK * (len(found[0]) - 1 - own * self.longest_space)

        return SPACES.sub(run, " " + text)[1:]

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Ids of each text, begin and end included, as little-endian 32-bit numbers."""
        odd = pc.match_substring_regex(texts, ODD_SPACES)
        if pc.any(odd).as_py():
            texts = pc.replace_with_mask(texts, odd, pa.array(map(self.parted, texts.filter(odd).to_pylist()), texts.type))
        words = pc.split_pattern(texts, " ")
        distinct = words.flatten().dictionary_encode()
        found = self._ids_of(distinct.dictionary.to_pylist())
        sizes = np.array([len(i) // 4 for i in found], dtype=np.int64)
        number = distinct.indices.to_numpy()
        ids = _gather(np.frombuffer(b"".join(found), dtype="<i4"), sizes, number)
        borders = np.append(0, np.cumsum(sizes[number]))[words.offsets.to_numpy() - words.offsets[0].as_py()].tolist()
        begin, end = (np.array([i], dtype="<i4").tobytes() for i in self.ends)
        filled = pc.greater(pc.binary_length(texts), 0).to_pylist()
        return [begin + ids[a:b].tobytes() + end if some else begin + end for a, b, some in zip(borders, borders[1:], filled)]

    def _ids_of(self, words: list[str]) -> list[bytes]:
        """Ids of distinct words. The first words met are mostly the frequent ones: these are kept, others encoded again."""
        found = [self.known.get(w) for w in words]
        new = [n for n, i in enumerate(found) if i is None]
        start, size = 0, 0
        for end, n in enumerate(new, 1):
            size += len(words[n]) + 1
            if size > SYMBOLS_AT_ONCE or end == len(new):
                for k, ids in zip(new[start:end], self.encode_words([words[k] for k in new[start:end]])):
                    found[k] = ids
                    if len(self.known) < WORDS_KEPT and len(words[k]) <= LONGEST_KEPT:
                        self.known[words[k]] = ids
                start, size = end, 0
        return found

    def decode(self, ids: bytes) -> bytes:
        """The text, in UTF-8, of ids packed as little-endian 32-bit numbers."""
        numbers = np.frombuffer(ids, dtype="<i4")
        sizes = self.text_sizes[numbers]
        text = _gather(self.text_of_ids, self.text_sizes, numbers).tobytes()
        try:
            text.decode()
        except UnicodeDecodeError:
            text = text.decode(errors="each_byte").encode()
        return text[1:] if text[:1] == b" " and int(numbers[np.argmax(sizes > 0)]) not in self.unmarked else text


def encode_documents(docs: DataFrame, model_path: str | None = None, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Rows (doc_id, ids, decoded), one per input row.

    ``ids`` holds the piece ids with those of begin and end as little-endian 32-bit numbers, as
    ``numpy.frombuffer`` reads them, and ``decoded`` the UTF-8 text that they decode to.
    ``model_path`` names a BPE model on the machine that plans the job; by default the 32k model in
    the folder that the environment variable TOKENIZER_DIR names. A null or empty text has only
    the begin and end ids. Ids of documents may be null or repeat; other columns are not read.
    """
    spark = docs.sparkSession
    ship_package(spark)
    tables = spark.sparkContext.broadcast(
        PieceCodec.read(model_path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = replace(tables.value, known={})
        for rows in text_slices(batches, 1):
            ids = codec.encode(pc.fill_null(rows.column(1), ""))
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array(ids, pa.binary()), pa.array(map(codec.decode, ids), pa.binary())],
                ["doc_id", "ids", "decoded"])

    kind = dict(docs.dtypes)[id_col]
    return (docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
            .mapInArrow(encode, f"doc_id {kind}, ids binary, decoded binary"))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Number of piece ids of every document, with digests of the ids and of the text that they decode to."""
    encoded = encode_documents(table(spark, folder, "documents"))
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
