"""Operational jobs: landing, checks, retention, watermarks, backups, run logs.

These read the planning inputs and their run log. Checks return the
violating rows as DataFrames (for a quarantine table or an alert), never
raise; retention returns the rows to keep as the next table version.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfplan.functions import clean as C
from shelfplan.functions import dates as D
from shelfplan.functions.hashing import hash32, hash64
from shelfplan.plans.masters import article_master, franchise_master
from shelfplan.plans.sales import RUN_DATE, billing_lines, daily_sales
from shelfplan.session import output_dir
from shelfplan.sources import snapshots, store
from shelfplan.sources.extracts import clean_extract
from shelfplan.sources.tables import INPUT_TABLES, Tables

# Column holding the date each extract is tracked by for its watermark.
WATERMARK_COLUMNS = {
    "article_extract": "update_date",
    "price_extract": "update_date",
    "vendor_extract": "purchase_info_start_date",
    "sales_extract": "create_date",
    "order_extract": "create_date",
    "grouping_extract": "create_date",
}
# First article code column of each input table (None: the table has none).
CODE_COLUMNS = {
    "sales_extract": "article_id", "order_extract": "article_id", "article_extract": "article",
    "price_extract": "article", "vendor_extract": "article", "grouping_extract": None, "tier_caps": None,
    "sales_targets": None, "stock_snapshots": "article_code", "manual_overrides": "article_code",
    "payloads": None, "task_log": None,
}
OVERRIDE_KEY = ["kind", "tier", "article_code", "dc_code", "rdc_code", "franchise_code", "start_of_month",
                "adjust_version"]

# A sketch of 2^14 registers is off by less than one percent on average.
REACH_SKETCH_BITS = 14


def retention_cut(newest: F.Column, keep_months: int) -> F.Column:
    return F.add_months(F.trunc(newest, "month"), -keep_months)


def retain_recent(df: DataFrame, date_col: F.Column, keep_months: int) -> DataFrame:
    """Rows dated on or after (month of the newest date - keep_months); 0 keeps all."""
    if keep_months == 0:
        return df
    newest = df.agg(F.max(date_col).alias("_newest"))
    return df.crossJoin(F.broadcast(newest)).filter(date_col >= retention_cut(F.col("_newest"), keep_months)).drop("_newest")


def retain_recent_per_key(df: DataFrame, key: F.Column, date_col: F.Column, keep_months: int) -> DataFrame:
    """Per key, rows dated on or after (month of the key's newest date - keep_months); undated rows kept."""
    d = df.withColumn("_k", key).withColumn("_d", date_col)
    newest = d.groupBy(F.col("_k").alias("_nk")).agg(F.max("_d").alias("_newest"))
    j = d.join(newest, on=d["_k"].eqNullSafe(newest["_nk"]), how="left").drop("_nk")
    keep = F.col("_d").isNull() | (F.col("_d") >= retention_cut(F.col("_newest"), keep_months))
    return j.filter(keep).drop("_k", "_d", "_newest")


def watermarks(t: Tables) -> DataFrame:
    parts = []
    for table, col in WATERMARK_COLUMNS.items():
        d = C.parse_date(col)
        parts.append(t.read(table).agg(F.max(F.when(F.year(d) < 9999, d)).alias("watermark"))
                     .select(F.lit(table).alias("table_name"), "watermark"))
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    return u


def row_counts(t: Tables, names: list[str]) -> DataFrame:
    spark = t.spark
    parts = []
    for name in names:
        if not t.exists(name):
            parts.append(spark.range(1).select(F.lit(name).alias("table_name"), F.lit(0).cast("bigint").alias("n_rows"),
                                               F.lit(None).cast("bigint").alias("n_blank_code")))
            continue
        df = t.read(name)
        code = CODE_COLUMNS.get(name)
        blank = F.coalesce(F.sum(C.is_blank(code).cast("bigint")), F.lit(0)) if code else F.lit(None).cast("bigint")
        parts.append(df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("n_rows"),
                            blank.alias("n_blank_code")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def log_rollup(task_log: DataFrame, bucket: str = "day") -> DataFrame:
    first = F.try_to_date(F.trim(F.split("run_date_put", ",").getItem(0)))
    rows = F.coalesce(C.int_or_zero("process_number_put", "bigint"), F.lit(0))
    secs = F.trim("process_time").try_cast("int")
    g = task_log.groupBy("process_name_put", D.period_start(first, bucket).alias("period")).agg(
        F.sum(rows).cast("bigint").alias("rows"), F.round(F.avg(secs), 2).alias("mean_seconds"),
        F.count(F.lit(1)).alias("runs"))
    return g


def monthly_summary(task_log: DataFrame) -> DataFrame:
    mode = F.split("process_type", r"\|").getItem(0)
    f = task_log.filter(mode == "foreground")
    return f.groupBy(F.trunc("update_date", "month").alias("month")).agg(
        F.sum(F.coalesce(C.int_or_zero("process_number_put", "bigint"), F.lit(0))).cast("bigint").alias("rows"),
        F.round(F.avg(F.trim("process_time").try_cast("int")), 2).alias("mean_seconds"),
        F.count(F.lit(1)).alias("runs"))


def log_page(task_log: DataFrame, search: str = "sales", page: int = 2, size: int = 10) -> DataFrame:
    """One page of matching log rows, newest first, with total and filtered counts."""
    pat = f"%{search.lower()}%"
    match = C.any_of([F.coalesce(F.lower(c).like(pat), F.lit(False)) for c in ("process_name_put", "process_message", "status")])
    m = task_log.filter(match)
    page_rows = m.orderBy(F.col("update_date").desc(), F.col("process_id").asc()).offset((page - 1) * size).limit(size)
    counts = task_log.agg(F.count(F.lit(1)).alias("total"), F.sum(match.cast("bigint")).alias("filtered"))
    return page_rows.crossJoin(F.broadcast(counts)).select(
        "process_id", "process_name_put", "status", "update_date", "total",
        F.coalesce("filtered", F.lit(0)).cast("bigint").alias("filtered"))


def constraint_violations(tier_caps: DataFrame) -> DataFrame:
    rules = [("lead_time_non_negative", F.col("lead_time") < 0),
             ("cap_non_negative", F.col("inventory_cap_value") < 0),
             ("tier_known", ~F.col("tier").isin("fc", "rdc", "dc"))]
    cols = ["tier", "dc_code", "rdc_code", "franchise_code", "lead_time", "inventory_cap_value", "update_date"]
    arr = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules])
    e = tier_caps.select(*cols, F.explode(F.filter(arr, lambda x: x.isNotNull())).alias("rule"))
    return e.select("rule", "tier", "dc_code", "rdc_code", "franchise_code",
                    F.col("lead_time").cast("smallint").alias("lead_time"),
                    F.col("inventory_cap_value").cast(C.AMOUNT).alias("inventory_cap_value"), "update_date")


def duplicate_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key values held by more than one row; nulls compare equal (grouping does that)."""
    full = F.sha2(F.to_json(F.struct(*df.columns)), 256)
    g = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"), F.countDistinct(full).alias("n_distinct"))
    return g.filter(F.col("n_rows") > 1)


def missing_references(sales_extract: DataFrame, shops: DataFrame, master: DataFrame) -> DataFrame:
    lines = billing_lines(sales_extract)
    shop_ref = lines.filter(~F.col("_blank_shop")).groupBy(F.col("franchise_code").alias("code")).agg(
        F.count(F.lit(1)).alias("n_rows")).join(shops.select(F.col("franchise_code").alias("code")), on="code",
                                                how="left_anti").withColumn("ref_column", F.lit("soff"))
    art_ref = lines.filter(~F.col("_blank_article")).groupBy(F.col("article_code").alias("code")).agg(
        F.count(F.lit(1)).alias("n_rows")).join(master.select(F.col("article_code").alias("code")), on="code",
                                                how="left_anti").withColumn("ref_column", F.lit("article_id"))
    return shop_ref.unionByName(art_ref).select("ref_column", "code", "n_rows")


# --------------------------------------------------------------------------- queries over a table folder

def clean_extract_fields(spark: SparkSession, base: str) -> DataFrame:
    return clean_extract(Tables(spark, base).sales_extract)


def retention_task_log(spark: SparkSession, base: str, keep_months: int = 6) -> DataFrame:
    tl = Tables(spark, base).task_log
    return retain_recent(tl, F.to_date("update_date"), keep_months)


def retention_per_key(spark: SparkSession, base: str, keep_months: int = 3) -> DataFrame:
    pe = Tables(spark, base).price_extract
    return retain_recent_per_key(pe, F.trim("article"), C.parse_date("update_date"), keep_months)


def rerun_daily_sales(spark: SparkSession, base: str, run_date=RUN_DATE, rerun_date="2024-03-01",
                      sla_days: int = 0) -> DataFrame:
    """Stored daily sales minus rows from the rerun date on, plus the recomputed rerun slice."""
    from shelfplan.operators.merge import upsert
    t = Tables(spark, base)
    master = article_master(t.article_extract)
    cols = ["article_code", "franchise_code", "data_date", "actual_sales_qty", "actual_sales_value"]
    stored = daily_sales(t.sales_extract, master, run_date=run_date).select(*cols)
    r = D.to_date(rerun_date)
    kept = stored.filter(F.col("data_date") < F.lit(r))
    slice_ = daily_sales(t.sales_extract, master, data_date=r - dt.timedelta(days=1), run_date=r,
                         sla_days=sla_days).select(*cols)
    return upsert(kept, slice_, ["article_code", "franchise_code", "data_date"]).table


def advance_watermark(spark: SparkSession, base: str) -> DataFrame:
    return watermarks(Tables(spark, base))


def backup_copy(spark: SparkSession, base: str) -> DataFrame:
    """Back up the targets as ``sales_targets_bk`` and return what the backup holds.

    The backup is a new table version: readers see the earlier one until it is complete.
    """
    backup = f"{output_dir(spark)}/backups/sales_targets_bk"
    version = store.write_version(Tables(spark, base).sales_targets, backup)
    return spark.read.parquet(f"{backup}/{version}")


def reshape_migration(spark: SparkSession, base: str) -> DataFrame:
    """Store the sales targets, move the stored table to its new layout and return what it then holds."""
    folder = f"{output_dir(spark)}/migrations"
    snapshots.publish(spark, folder, snapshots.write(Tables(spark, base).sales_targets, folder, "sales_targets", replaced=None))
    snapshots.reshape(spark, folder, "sales_targets", [
        F.trim("code").alias("code"), "target_level", "start_of_month",
        F.round("sales_target_value", 6).cast("decimal(20,6)").alias("sales_target_value"), F.to_date("update_date").alias("update_date")])
    return snapshots.read(spark, folder, "sales_targets")


def table_row_counts(spark: SparkSession, base: str) -> DataFrame:
    return row_counts(Tables(spark, base), [*INPUT_TABLES, "absent_table"])


def run_log_rollup(spark: SparkSession, base: str, bucket: str = "day") -> DataFrame:
    return log_rollup(Tables(spark, base).task_log, bucket)


def task_log_monthly_summary(spark: SparkSession, base: str) -> DataFrame:
    return monthly_summary(Tables(spark, base).task_log)


def log_browser_page(spark: SparkSession, base: str, search: str = "sales", page: int = 2, size: int = 10) -> DataFrame:
    return log_page(Tables(spark, base).task_log, search, page, size)


def preview_rows(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    t = Tables(spark, base)
    d = daily_sales(t.sales_extract, article_master(t.article_extract))
    return d.select("article_code", "franchise_code", "data_date", "actual_sales_qty", "actual_sales_value").orderBy(
        "article_code", "franchise_code", "data_date").limit(n)


def code_hash_keys(spark: SparkSession, base: str) -> DataFrame:
    m = article_master(Tables(spark, base).article_extract)
    return m.select("article_code", hash32("article_code").alias("hash32"), hash64("article_code").alias("hash64"))


def article_reach_approx(spark: SparkSession, base: str) -> DataFrame:
    """Approximate number of shops per article and month.

    The sketch of a group grows with its shops, so the many articles that few shops sell take little memory.
    """
    t = Tables(spark, base)
    d = daily_sales(t.sales_extract, article_master(t.article_extract))
    return d.groupBy("article_code", "start_of_month").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("franchise_code", REACH_SKETCH_BITS)).alias("shops"))


def key_uniqueness_check(spark: SparkSession, base: str) -> DataFrame:
    mo = Tables(spark, base).manual_overrides
    return duplicate_keys(mo, OVERRIDE_KEY).select(*OVERRIDE_KEY, "n_rows", "n_distinct")


def reference_key_check(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return missing_references(t.sales_extract, franchise_master(t.tier_caps), article_master(t.article_extract))


def check_constraint_violations(spark: SparkSession, base: str) -> DataFrame:
    return constraint_violations(Tables(spark, base).tier_caps)
