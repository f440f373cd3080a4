"""Near-duplicate documents by SimHash fingerprints.

A document's 64-bit fingerprint has a bit set where more than half of its word
shingles have that bit set in their hash. Documents whose fingerprints differ in
at most two bits are linked, and linked documents form groups.

Finding the links does not compare all pairs. Each fingerprint is mapped to the
number of set bits in each of its 32 two-bit segments. Two fingerprints that differ
in d bits lie at a Manhattan distance of at most d in this space, so only pairs
within two steps of each other can be linked. Such a pair differs in at most two
coordinates and therefore agrees on at least three of five blocks of coordinates:
the grid cells are the ten choices of three blocks, and a join on the cells finds
every pair in range. The Manhattan distance drops most of the rest, and the exact
bit distance decides. Equal fingerprints are one node of this search, so groups of
exact copies cost one row.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfplan.llm.components import connected_components
from shelfplan.llm.workspace import stage, table
from shelfplan.session import ship_package

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
LOW_BITS = 0x5555555555555555
BLOCKS = 5
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Fingerprint of one UTF-8 text as a signed 64-bit number; 0 for a text without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    set_bits = np.zeros(64, dtype=np.int64)
    for start in range(0, n, HASHES_AT_ONCE):
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(words[i:i + shingle_words]), HASH_SEED)
                           for i in range(start, min(n, start + HASHES_AT_ONCE))], dtype="<u8")
        set_bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(set_bits * 2 > n, bitorder="little").view("<i8")[0])


def _fingerprint_of(docs: DataFrame, text_col: str, shingle_words: int) -> Column:
    ship_package(docs.sparkSession)

    @F.pandas_udf("long")
    def fp(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return fp(F.col(text_col).cast("binary"))


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Rows (doc_id, fp), one per input row."""
    return docs.select(F.col(id_col).alias("doc_id"), _fingerprint_of(docs, text_col, shingle_words).alias("fp"))


def segment_counts(fp: Column) -> Column:
    """Set bits of each two-bit segment, packed as 32 two-bit numbers into one long."""
    low, high = fp.bitwiseAND(F.lit(LOW_BITS)), F.shiftrightunsigned(fp, 1).bitwiseAND(F.lit(LOW_BITS))
    return F.shiftleft(low.bitwiseAND(high), 1).bitwiseOR(low.bitwiseXOR(high))


def manhattan(a: Column, b: Column) -> Column:
    """Manhattan distance of two packed count vectors with coordinates 0, 1 and 2."""
    differs = a.bitwiseXOR(b)
    low = differs.bitwiseAND(F.lit(LOW_BITS))
    high = F.shiftrightunsigned(differs, 1).bitwiseAND(F.lit(LOW_BITS))
    return F.bit_count(low) + 2 * F.bit_count(high.bitwiseAND(F.bitwise_not(low)))


def _cells(counts: Column) -> Column:
    """The grid cells of a count vector: its coordinates in each choice of three of the five blocks."""
    borders = [round(32 * i / BLOCKS) for i in range(BLOCKS + 1)]
    masks = [sum(3 << (2 * i) for i in range(lo, hi)) for lo, hi in zip(borders, borders[1:])]
    signed = lambda m: m - (1 << 64) if m >> 63 else m
    return F.array(*[
        F.struct(F.lit(k).cast("byte").alias("grid"),
                 counts.bitwiseAND(F.lit(signed(reduce(int.__or__, chosen))).cast("long")).alias("cell"))
        for k, chosen in enumerate(combinations(masks, BLOCKS - MAX_BITS))])


def near_pairs(fps: DataFrame) -> DataFrame:
    """Pairs (u, v) of distinct fingerprints, u > v, that differ in one or two bits."""
    points = fps.select("fp").distinct().withColumn("counts", segment_counts(F.col("fp")))
    in_cells = points.select("fp", "counts", F.inline(_cells(F.col("counts"))))
    a, b = in_cells.alias("a"), in_cells.alias("b")
    return (a.join(b, (F.col("a.grid") == F.col("b.grid")) & (F.col("a.cell") == F.col("b.cell"))
                   & (F.col("a.fp") > F.col("b.fp"))
                   & (manhattan(F.col("a.counts"), F.col("b.counts")) <= MAX_BITS)
                   & (F.bit_count(F.col("a.fp").bitwiseXOR(F.col("b.fp"))) <= MAX_BITS))
            .select(F.col("a.fp").alias("u"), F.col("b.fp").alias("v")).distinct())


def _rooted(of_docs: DataFrame, first_id: Column | None = None) -> DataFrame:
    """Rows (fp, first_id, root), one per fingerprint of ``of_docs`` (doc_id, fp); linked ones share their root."""
    nodes = of_docs.groupBy("fp").agg(F.min("doc_id").alias("first_id") if first_id is None else first_id)
    components = connected_components(near_pairs(of_docs))
    return (nodes.join(components, nodes.fp == components.node, "left")
            .select("fp", "first_id", F.coalesce("component", "fp").alias("root")))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Group of each document: rows (doc_id, fingerprint, component_id), one per input row.

    ``component_id`` is the smallest document id reachable over links, the document
    itself included. Texts without words, null ones too, have the fingerprint 0 and are
    linked like any other. Rows with a null id keep their row and take the group's
    smallest id; a group of null ids only has a null ``component_id``. Rows that repeat
    an id are linked by each of their texts on its own. An empty table gives an empty
    result; other columns are not read.
    """
    of_docs = stage(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    rooted = _rooted(of_docs)
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = rooted.join(smallest, "root").select("fp", "component_id")
    return of_docs.join(groups, "fp").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of ``docs``, that with the smallest id, of each group of near duplicates; all columns stay.

    Rows are told apart by a key of their own, so ids may be null or repeat. A null id counts as
    the smallest.
    """
    whole = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc")
    rows = stage(docs.select(whole, F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"),
                             _fingerprint_of(docs, text_col, SHINGLE_WORDS).alias("fp")), "fingerprinted-documents")
    first = F.min(F.struct("doc_id", "row")).alias("first_id")
    kept = _rooted(rows, first).groupBy("root").agg(F.min("first_id").alias("first_id")).select("first_id.row")
    return rows.join(kept, "row", "left_semi").select("doc.*")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicate_groups(table(spark, folder, "documents"))
