"""Stretches of a document in which the same words repeat over and over.

A run is a stretch of words with a smallest period ``q`` (words ``q`` apart are equal) of at
least 24 words and three periods that no neighbouring word extends.

The suffixes of a text that share their first words form a class, and classes unite as fewer
words are asked for. The suffixes are sorted, neighbours in that order are linked by the number
of words that they share, and the links are taken from the longest down (Kruskal's order).
Every class keeps the ordered positions of its suffixes. Two positions that become neighbours
when classes unite over ``l`` shared words, at a distance ``q`` within ``l``, show that the words
from the first on repeat with period ``q`` for ``l + q`` words. That is a run if the word before does
not repeat as well, and no smaller period exists, since a position between the two would show it.

In a run of 24 words and three periods the two positions share at least 16 words, so only texts in
which 16 words in a row occur twice, as equal hashes tell, need their suffixes sorted.
"""

from __future__ import annotations

from bisect import bisect, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfplan.llm.slices import text_slices
from shelfplan.session import ship_package

LEAST_WORDS = 24
LEAST_PERIODS = 3
# The least of max(LEAST_WORDS - q, (LEAST_PERIODS - 1) * q) over all periods q.
SHARED_WORDS = 16
MIX = np.uint64(0x9E3779B97F4A7C15)
Run = tuple[int, int, int]


def _repeats(words: list[bytes]) -> bool:
    """Whether some ``SHARED_WORDS`` words in a row may occur twice; never false if they do."""
    hashes = np.fromiter(map(hash, words), dtype=np.int64, count=len(words)).view(np.uint64)
    width = 1
    while width < SHARED_WORDS:
        mixed = hashes * MIX
        hashes = (mixed ^ (mixed >> np.uint64(29)))[:-width] + hashes[width:]
        width *= 2
    hashes.sort()
    return bool((hashes[1:] == hashes[:-1]).any())


def _sorted_suffixes(numbers: np.ndarray) -> np.ndarray:
    """Positions in the order of their suffixes, by doubling the number of words that are compared."""
    n, width = len(numbers), 1
    rank = numbers.astype(np.int64)
    while True:
        next_rank = np.zeros(n, dtype=np.int64)
        next_rank[:-width] = rank[width:] + 1
        key = rank * (n + 1) + next_rank
        order = np.argsort(key, kind="stable")
        rank = np.empty(n, dtype=np.int64)
        rank[order] = np.cumsum(np.append(False, np.diff(key[order]) != 0))
        width *= 2
        if rank[order[-1]] == n - 1 or width >= n:
            return order


def _shared_words(numbers: list[int], order: list[int]) -> np.ndarray:
    """How many words each suffix shares with the one before it in ``order``."""
    n = len(numbers)
    before = [-1] * n
    for a, b in zip(order, order[1:]):
        before[b] = a
    shared, length = [0] * n, 0
    for i, j in enumerate(before):
        if j < 0:
            length = 0
            continue
        end = n - max(i, j)
        while length < end and numbers[i + length] == numbers[j + length]:
            length += 1
        shared[i] = length
        length = max(0, length - 1)
    return np.array(shared)[order]


def find_runs(words: list[bytes]) -> list[Run]:
    """All runs (start, length, period), by start and period."""
    if len(words) < LEAST_WORDS or not _repeats(words):
        return []
    number: dict[bytes, int] = {}
    numbers = [number.setdefault(w, len(number)) for w in words]
    suffixes = _sorted_suffixes(np.array(numbers))
    order = suffixes.tolist()
    shared = _shared_words(numbers, order)
    links = np.flatnonzero(shared >= SHARED_WORDS)
    links = links[np.argsort(-shared[links], kind="stable")]
    parent: dict[int, int] = {}
    places: dict[int, list[int]] = {}
    runs = []

    def root(i: int) -> int:
        while (up := parent.setdefault(i, i)) != i:
            parent[i] = i = parent[up]
        return i

    def seed(first: int, second: int, length: int) -> None:
        period = second - first
        if (length >= (LEAST_PERIODS - 1) * period and length + period >= LEAST_WORDS
                and (first == 0 or numbers[first - 1] != numbers[second - 1])):
            runs.append((first, length + period, period))

    for link, length in zip(links.tolist(), shared[links].tolist()):
        a, b = root(order[link - 1]), root(order[link])
        large, small = places.pop(a, [a]), places.pop(b, [b])
        if len(large) < len(small):
            a, b, large, small = b, a, small, large
        parent[b] = a
        # Only pairs of one position from each class are new neighbours.
        for last, place, following in zip([-1, *small], small, [*small[1:], len(words)]):
            k = bisect(large, place)
            if k and large[k - 1] > last:
                seed(large[k - 1], place, length)
            if k < len(large) and large[k] < following:
                seed(place, large[k], length)
        if len(small) * 8 < len(large):
            for place in small:
                insort(large, place)
        else:
            large = sorted(large + small)
        places[a] = large
    return sorted(runs, key=lambda r: (r[0], r[2]))


def without_repeats(words: list[bytes], runs: list[Run]) -> list[bytes]:
    """The words without those that a run holds after its first period."""
    if not runs:
        return words
    kept = np.ones(len(words), dtype=bool)
    for start, length, period in runs:
        kept[start + period:start + length] = False
    return [words[i] for i in np.flatnonzero(kept).tolist()]


def collapse_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows (doc_id, runs, collapsed), one per input row.

    ``runs`` lists the runs (start, length, period) of the text, counted in words between
    white space; ``collapsed`` holds the words that are left when each run keeps its first
    period only, joined by single spaces. A null or empty text has no runs and an empty
    ``collapsed``. Ids may be null or repeat; other columns are not read.
    """
    ship_package(docs.sparkSession)
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches, 1):
            runs, texts = [], []
            for text in rows.column(1).to_pylist():
                words = (text or b"").split()
                runs.append(find_runs(words))
                texts.append(b" ".join(without_repeats(words, runs[-1])))
            runs = [[dict(zip(("start", "length", "period"), r)) for r in rs] for rs in runs]
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array(runs, pa.list_(run)), pa.array(texts, pa.binary()).cast(pa.string())],
                ["doc_id", "runs", "collapsed"])

    kind = dict(docs.dtypes)[id_col]
    return (docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
            .mapInArrow(collapse, f"doc_id {kind}, runs array<struct<start: bigint, length: bigint, period: bigint>>, "
                                  "collapsed string"))


def with_strongest_run(collapsed: DataFrame) -> DataFrame:
    """Per document the number of runs, the one that repeats most often, and digests of all runs and of the collapsed text.

    The first of equally strong runs counts; without runs its columns are null.
    """
    strongest = F.array_max(F.transform("runs", lambda r: F.struct(
        (r.length / r.period).alias("exponent"), (-r.start).alias("start"), (-r.period).alias("period"), r.length.alias("length"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return collapsed.withColumn("strongest", strongest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("strongest.start")).alias("start"), "strongest.length",
        (-F.col("strongest.period")).alias("period"),
        F.expr("1000 * strongest.length div -strongest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
