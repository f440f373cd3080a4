"""Structured Streaming variants of the ingest and sales jobs.

Each job reads its input folder as a file stream, keeps progress in a
checkpoint folder and writes a result that a restart continues without
applying anything twice:

* ``ingest_upsert_stream``: each micro-batch of ingest requests is validated and
  flattened, and its newest row per key stored. The newest row over all batches is
  the table (newest batch time, later arrival breaking ties), so the result does not
  depend on how the requests are cut into batches.
* ``dedupe_stream``: each batch stores its own distinct billing lines, and the distinct lines over
  all batches are the table, so a line that is delivered again drops out however late it comes,
  and no batch has to look up earlier ones.
* ``daily_sales_stream``: each batch stores its own totals per article, shop and day,
  and the table is their sum, so late lines update their day and no state is kept.

Batches are added to one stored table (``sources.snapshots``), each once, so a batch that is
replayed after a restart changes nothing. Small files are joined as they gather, so the last
of many batches takes no longer to plan than the first.

Folders go below ``spark.checkpoint.dir`` (else the session's warehouse
folder), both shared on a cluster.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfplan.functions import clean as C
from shelfplan.plans.ingest import flat_rdc_rows, validate_payloads
from shelfplan.plans.sales import QTY, billing_lines, valid_sales
from shelfplan.session import output_dir
from shelfplan.sources import snapshots
from shelfplan.sources.tables import Tables


def new_run_dir(spark: SparkSession, name: str) -> str:
    return f"{output_dir(spark)}/streams/{name}-{uuid.uuid4().hex}"


# Bytes of new files that one batch takes: each batch has a fixed cost, so their number should follow the amount of data, not of files.
BATCH_SIZE = 128 * 2 ** 20


def _source(spark: SparkSession, path: str, max_files: int | None = 1) -> DataFrame:
    """File stream over a Parquet dataset given as a folder or as a single file.

    A batch takes ``max_files`` files, or files of ``BATCH_SIZE`` bytes in all if that is None.
    """
    schema = spark.read.parquet(path).schema
    limit = ("maxBytesPerTrigger", BATCH_SIZE) if max_files is None else ("maxFilesPerTrigger", max_files)
    reader = spark.readStream.schema(schema).option(*limit)
    if _is_file(spark, path):
        parent, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("basePath", parent).parquet(f"{parent}/{name}*")
    return reader.parquet(path)


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())


RDC_STORE_COLUMNS = ["dc_code", "rdc_code", "dc_name", "rdc_name", "lead_time_rdc", "inventory_cap_value_rdc",
                     "update_date", "received_at", "payload_id", "item_pos"]
RDC_KEYS = ["dc_code", "rdc_code"]


def newest_rdc_rows(rows: DataFrame) -> DataFrame:
    order = F.struct("update_date", "received_at", "payload_id", "item_pos")
    return rows.groupBy(*RDC_KEYS).agg(F.max_by(F.struct(*RDC_STORE_COLUMNS), order).alias("r")).select("r.*")


def add_rdc_batch(batch: DataFrame, run_dir: str, batch_id: int) -> None:
    """Store the newest regional lead times and caps of one micro-batch of requests."""
    ok = validate_payloads(batch).filter("accepted").select("payload_id")
    newest = newest_rdc_rows(flat_rdc_rows(batch.join(ok, on="payload_id", how="left_semi")))
    snapshots.add_batch(newest, run_dir, "lead_time_cap_rdc", batch_id, combine=newest_rdc_rows)


def ingest_upsert_stream(spark: SparkSession, payload_path: str, run_dir: str, max_files: int = 1) -> DataFrame:
    q = (_source(spark, payload_path, max_files).writeStream
         .foreachBatch(lambda df, bid: add_rdc_batch(df, run_dir, bid))
         .option("checkpointLocation", f"{run_dir}/checkpoint")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return newest_rdc_rows(snapshots.read(spark, run_dir, "lead_time_cap_rdc")).select("dc_code", "rdc_code", "dc_name", "rdc_name", "lead_time_rdc", "inventory_cap_value_rdc",
                      "update_date")


DEDUPE_OUTPUT = ["billing_no", "soff", "sale_order", "item_number", "article_id", "create_date", "sale_qty", "net_inc_tax"]


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Distinct lines of several batches.

    They are dealt out by their columns first: lines of different batches seldom repeat, and a task that looked for
    repeats in what it reads would hold nearly all of it in memory.
    """
    return lines.repartition(*lines.columns).distinct()


def add_lines(batch: DataFrame, run_dir: str, batch_id: int) -> None:
    """Store the distinct dated lines of a micro-batch."""
    lines = batch.filter(C.parse_date("create_date").isNotNull()).distinct()
    snapshots.add_batch(lines, run_dir, "lines", batch_id, combine=distinct_lines)


def dedupe_stream(spark: SparkSession, sales_path: str, run_dir: str, max_files: int | None = 1) -> DataFrame:
    """Every distinct dated billing line once, with all its columns, however the input is cut into files."""
    q = (_source(spark, sales_path, max_files).writeStream.foreachBatch(lambda df, bid: add_lines(df, run_dir, bid))
         .option("checkpointLocation", f"{run_dir}/checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    return distinct_lines(snapshots.read(spark, run_dir, "lines"))


DAILY_KEYS = ["article_code", "franchise_code", "data_date"]


def daily_totals(rows: DataFrame, qty: str = "actual_sales_qty", value: str = "actual_sales_value") -> DataFrame:
    return rows.groupBy(*DAILY_KEYS).agg(F.sum(qty).cast(QTY).alias("actual_sales_qty"), F.sum(value).cast(QTY).alias("actual_sales_value"))


def daily_sales_stream(spark: SparkSession, sales_path: str, run_dir: str, max_files: int | None = 1) -> DataFrame:
    """Daily sales from the stored totals of each micro-batch: late lines count, and no state is kept."""
    source = _source(spark, sales_path, max_files)

    def add(batch: DataFrame, batch_id: int) -> None:
        lines = valid_sales(billing_lines(batch)).filter(F.col("data_date").isNotNull())
        snapshots.add_batch(daily_totals(lines, "qty", "value"), run_dir, "daily", batch_id, combine=daily_totals)

    q = (source.writeStream.foreachBatch(add).option("checkpointLocation", f"{run_dir}/checkpoint")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return daily_totals(snapshots.read(spark, run_dir, "daily"))


# --------------------------------------------------------------------------- queries over a table folder

def stream_ingest_upsert(spark: SparkSession, base: str) -> DataFrame:
    return ingest_upsert_stream(spark, Tables(spark, base).path("payloads"), new_run_dir(spark, "ingest"))


def stream_late_dedupe(spark: SparkSession, base: str) -> DataFrame:
    return dedupe_stream(spark, Tables(spark, base).path("sales_extract"), new_run_dir(spark, "dedupe"), max_files=None).select(*DEDUPE_OUTPUT)


def stream_daily_sales(spark: SparkSession, base: str) -> DataFrame:
    return daily_sales_stream(spark, Tables(spark, base).path("sales_extract"), new_run_dir(spark, "daily"), max_files=None)
