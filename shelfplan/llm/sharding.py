"""Random order and even shards for a data set larger than memory.

Two passes: every record first goes to one of many buckets by a seeded hash, each bucket
small enough for memory; then each bucket is put in random order by a Fisher-Yates shuffle
(Spark's ``shuffle`` function) and written. Read one bucket after the other, the records are
in uniformly random order, and dealing them out in turn makes shards whose sizes differ by at
most one record.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfplan.llm.workspace import stage, table

BUCKET_BYTES = 16 << 20
SHARDS = 8
SEED = 20_240_229


def shuffled_buckets(docs: DataFrame, text_col: str = "text", bucket_bytes: int = BUCKET_BYTES, seed: int = SEED) -> DataFrame:
    """Rows (bucket, position, doc): ``doc`` holds all columns of an input row.

    ``position`` counts from 0 in each bucket. The result is written to the shared folder and
    read back. The same files, settings and seed give the same order. Rows that are equal or
    have null ids spread like any others, since the hash also covers a row's place in the input.
    """
    total = docs.agg(F.sum(F.coalesce(F.octet_length(text_col), F.lit(0)) + 64)).first()[0] or 0
    n = max(1, math.ceil(total / bucket_bytes))
    key = F.xxhash64(F.lit(seed), F.monotonically_increasing_id())
    rows = docs.select(F.struct(key.alias("key"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc")).alias("row"))
    buckets = (rows.withColumn("bucket", F.pmod(F.col("row.key"), F.lit(n)).cast("int"))
               .repartition(n, "bucket").groupBy("bucket").agg(F.sort_array(F.collect_list("row")).alias("rows"))
               .sortWithinPartitions("bucket"))
    shuffled = buckets.select("bucket", F.posexplode(F.shuffle("rows", seed)).alias("position", "row"))
    return stage(shuffled.select("bucket", "position", "row.doc"), "buckets")


def deal_out(buckets: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Rows (doc, shard, slot): the records of all buckets dealt out to ``shards`` in turn.

    Slots count from 0 in each shard without gaps, and shard sizes differ by at most one.
    """
    sizes = buckets.groupBy("bucket").agg(F.count("*").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    place = F.col("before") + F.col("position")
    return (buckets.join(sizes.select("bucket", before.alias("before")), "bucket")
            .select("doc", F.pmod(place, F.lit(shards)).cast("int").alias("shard"),
                    F.floor(place / shards).cast("long").alias("slot")))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document, with the size and checksum of the text that was moved there."""
    text = F.coalesce("doc.text", F.lit(""))
    return deal_out(shuffled_buckets(table(spark, folder, "documents"))).select(
        "doc.doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
