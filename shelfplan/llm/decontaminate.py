"""Finding benchmark items in training documents.

The items form an inverted index with BM25 weights, scaled so that a passage with all words
of an item scores 1. Every passage of every document is a query. Items are stored in blocks,
and for each term the index lists the blocks that hold it, with its largest weight in each: a block
whose largest weights for the passage's terms do not add up to the threshold cannot hold a match and
is skipped (block-max WAND). The items of the other blocks are scored, and for each one above the
threshold the word shingles of its question and of its answer are looked up in the passage.

Word weights are counted over all items. The index itself is made in slices of a bounded size, shortest
items first; each slice is broadcast and queried in its own pass, so a benchmark may have any number of items.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from shelfplan.llm.workspace import stage, table
from shelfplan.session import ship_package

SHINGLE_WORDS = 5
MIN_OVERLAP = 0.8
MIN_SCORE = 0.6
ITEMS_PER_BLOCK = 16
SLICE_BYTES = 16 << 20
BOUNDS_AT_ONCE = 1 << 20
K1, B = 1.2, 0.75

find_words = re.compile(r"\w+").findall


def shingles(words: list[int]) -> set[tuple[int, ...]]:
    """Runs of five words; of a shorter text, the whole."""
    return {tuple(words[i:i + SHINGLE_WORDS]) for i in range(max(1, len(words) - SHINGLE_WORDS + 1))} if words else set()


def overlap(part: list[int], passage: set[tuple[int, ...]], words: list[int]) -> float:
    """Share of the shingles of ``part`` that the passage has; 1 for an empty part."""
    if len(part) < SHINGLE_WORDS:
        n = len(part)
        return float(any(words[i:i + n] == part for i in range(len(words) - n + 1)))
    own = shingles(part)
    return len(own & passage) / len(own)


def _ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of the ranges one after the other, and the range that each is from."""
    sizes = ends - starts
    source = np.repeat(np.arange(len(sizes)), sizes)
    return np.arange(len(source)) + (starts - np.cumsum(sizes) + sizes)[source], source


class ItemIndex:
    """Postings of some weighted items, in blocks, with the largest weight of each term in each block.

    Takes rows of ``weighted_items``. Words are numbered, and those of no item are -1.
    """

    def __init__(self, items: list[Row]):
        self.ids = [row.item_id for row in items]
        self.terms: dict[str, int] = {}
        number = lambda words: np.array([self.terms.setdefault(w, len(self.terms)) for w in words], dtype=np.int32)
        self.parts = [(number(row.question), number(row.answer)) for row in items]
        self.longest = max((len(q) + len(a) for q, a in self.parts), default=1)
        sizes = [len(row.weights) for row in items]
        term = number(w.term for row in items for w in row.weights)
        weight = np.fromiter((w.weight for row in items for w in row.weights), dtype=np.float64, count=len(term))
        item = np.repeat(np.arange(len(items), dtype=np.int32), sizes)
        order = np.lexsort((item, term))
        term, self.item, self.weight = term[order], item[order], weight[order]
        self.n_blocks = -(-len(items) // ITEMS_PER_BLOCK)
        # An entry stands for a term in a block: its postings are those from its own start to the next one's.
        block = self.item // ITEMS_PER_BLOCK
        first = np.flatnonzero(np.diff(term, prepend=-1) | np.diff(block, prepend=-1))
        self.entry_start = np.append(first, len(term))
        self.entry_block = block[first]
        self.entry_max = np.maximum.reduceat(self.weight, first) if len(first) else np.zeros(0)
        self.term_start = np.searchsorted(term[first], np.arange(len(self.terms) + 1))
        self.term_max = np.maximum.reduceat(self.entry_max, self.term_start[:-1]) if len(first) else np.zeros(0)

    def search(self, passage: np.ndarray, term: np.ndarray, n_passages: int) -> Iterator[tuple[int, int, float]]:
        """(passage, item position, score) of all items that score ``MIN_SCORE`` for the distinct (passage, term) pairs."""
        enough = MIN_SCORE - 1e-9
        likely = np.bincount(passage, self.term_max[term], n_passages)[passage] >= enough
        passage, term = passage[likely], term[likely]
        entry, pair = _ranges(self.term_start[term], self.term_start[term + 1])
        cell = passage[pair] * self.n_blocks + self.entry_block[entry]
        open_ = np.bincount(cell, self.entry_max[entry], n_passages * self.n_blocks)[cell] >= enough
        entry, pair = entry[open_], pair[open_]
        posting, source = _ranges(self.entry_start[entry], self.entry_start[entry + 1])
        both, place = np.unique(passage[pair[source]] * len(self.ids) + self.item[posting], return_inverse=True)
        scores = np.bincount(place, self.weight[posting], len(both))
        for k in np.flatnonzero(scores >= enough):
            yield *divmod(int(both[k]), len(self.ids)), float(scores[k])

    def matches(self, text: str) -> dict[int, tuple[float, float, float]]:
        """For each item in the text: score, question overlap and answer overlap of its best passage.

        Passages are twice as long as the longest item and overlap by half, so every item
        lies whole in one of them.
        """
        found = {}
        ids = np.fromiter((self.terms.get(m, -1) for m in find_words(text.lower())), dtype=np.int64)
        n_passages = max(1, -(-len(ids) // self.longest) - 1)
        at_once = max(1, BOUNDS_AT_ONCE // (2 * self.longest * self.n_blocks))
        for first in range(0, n_passages, at_once):
            last = min(first + at_once, n_passages)
            words = ids[first * self.longest:(last + 1) * self.longest]
            half = np.arange(len(words)) // self.longest
            in_two = np.concatenate([half, half - 1]), np.concatenate([words, words])
            real = (in_two[0] >= 0) & (in_two[0] < last - first) & (in_two[1] >= 0)
            pairs = np.unique(in_two[0][real] * len(self.terms) + in_two[1][real])
            at, passage = -1, set()
            for k, item, score in self.search(*np.divmod(pairs, max(1, len(self.terms))), last - first):
                if k != at:
                    at, here = k, words[k * self.longest:(k + 2) * self.longest].tolist()
                    passage = shingles(here)
                both = [overlap(part.tolist(), passage, here) for part in self.parts[item]]
                key = self.ids[item]
                if min(both) >= MIN_OVERLAP and (key not in found or found[key][0] < score):
                    found[key] = (score, *both)
        return found


def weighted_items(items: DataFrame) -> DataFrame:
    """Rows (item_id, question, answer, n_words, weights): the words of both parts, and the BM25 weight of each distinct word.

    The weights of an item add up to 1. Items without any word have no row.
    """
    @F.pandas_udf("array<string>")
    def words(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: find_words((text or "").lower()))

    parts = items.select(F.monotonically_increasing_id().alias("row"), "item_id", words("question").alias("question"), words("answer").alias("answer"))
    parts = stage(parts.withColumn("n_words", F.size("question") + F.size("answer")).filter("n_words > 0"), "item-words")
    of_all = parts.agg(F.count("*").alias("n"), F.avg("n_words").alias("mean")).first()
    counts = parts.select("row", "n_words", F.explode(F.concat("question", "answer")).alias("term")).groupBy("row", "n_words", "term").agg(F.count("*").alias("times"))
    held_by = counts.groupBy("term").agg(F.count("*").alias("n_items"))
    rarity = F.log(1 + (of_all.n - F.col("n_items") + 0.5) / (F.col("n_items") + 0.5))
    norm = K1 * (1 - B + B * F.col("n_words") / (of_all.mean or 1.0))
    weights = (counts.join(held_by, "term").withColumn("weight", rarity * F.col("times") * (K1 + 1) / (F.col("times") + norm))
               .groupBy("row").agg(F.sum("weight").alias("total"), F.collect_list(F.struct("term", "weight")).alias("weights")))
    share = F.transform("weights", lambda w: F.struct(w["term"].alias("term"), (w["weight"] / F.col("total")).alias("weight")))
    return parts.join(weights, "row").select("item_id", "question", "answer", "n_words", share.alias("weights"))


def _slices(items: DataFrame) -> Iterator[list[Row]]:
    """All weighted items, shortest first, in lists of at most ``SLICE_BYTES`` of text or one item."""
    some, size = [], 0
    for row in items.orderBy("n_words", "item_id").toLocalIterator():
        more = sum(len(word) + 1 for word in row.question + row.answer)
        if some and size + more > SLICE_BYTES:
            yield some
            some, size = [], 0
        some.append(row)
        size += more
    if some:
        yield some


def question_and_answer(benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """Rows (item_id, question, answer) from items in one text: the last sentence is the answer."""
    parts = r"(?s)^(.*[.!?:\n])\s*(\S.*)$"
    text = F.rtrim(F.coalesce(F.col(text_col), F.lit("")))
    split = F.regexp_extract(text, parts, 1) != ""
    return benchmark.filter(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("item_id"), F.when(split, F.regexp_extract(text, parts, 1)).otherwise(text).alias("question"),
        F.when(split, F.regexp_extract(text, parts, 2)).otherwise("").alias("answer"))


def find_items(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows (doc_id, item_id, score, question_overlap, answer_overlap) for each item found in a document.

    ``items`` has item_id, question and answer; a null or empty part is always found. Items
    without any word, null texts and empty tables give no rows. Rows that repeat an id are
    searched one by one, and equal findings are then one row.
    """
    spark = docs.sparkSession
    ship_package(spark)
    kinds = dict(docs.dtypes)[id_col], dict(items.dtypes)["item_id"]
    schema = f"doc_id {kinds[0]}, item_id {kinds[1]}, score double, question_overlap double, answer_overlap double"
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    found = []
    for some in _slices(weighted_items(items)):
        index = spark.sparkContext.broadcast(ItemIndex(some))

        def search(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                hits = [(k, item, *how) for k, text in enumerate(batch.column("text"))
                        for item, how in index.value.matches(text.as_py() or "").items()]
                columns = list(zip(*hits)) or [[], [], [], [], []]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(columns[0], pa.int64())), pa.array(columns[1], pa.int64() if kinds[1] == "bigint" else None),
                     *(pa.array(c, pa.float64()) for c in columns[2:])],
                    ["doc_id", "item_id", "score", "question_overlap", "answer_overlap"])

        found.append(rows.mapInArrow(search, schema))
    return reduce(DataFrame.union, found).distinct() if found else spark.createDataFrame([], schema)


def drop_contaminated(docs: DataFrame, items: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without the documents that hold a benchmark item.

    A document goes or stays by its own text, so ids may be null or repeat. Null texts stay.
    """
    texts = docs.select(F.xxhash64(text_col).alias("text_key"), F.col(text_col).alias("text"))
    found = stage(find_items(texts, items, "text_key").select("doc_id").distinct(), "found-items")
    return docs.join(found, F.xxhash64(docs[text_col]) == found["doc_id"], "left_anti")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in any document."""
    return find_items(table(spark, folder, "documents"), question_and_answer(table(spark, folder, "benchmark")))
