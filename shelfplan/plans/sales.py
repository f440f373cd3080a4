"""Sales jobs: daily article sales, category months, mappings, sales orders.

The billing extract is the largest input. Every job here filters it to the
incremental date slice first (on the landed, month-partitioned copy this is
a partition filter; on the raw text extract a filter on the parsed date),
aggregates to the article-shop-day grain (map-side partial aggregation, so
a hot article or shop costs one partial row per task), and only then joins
the article master. The sums of daily sales and billings stream past the
hashed article codes; other joins against the master are left to AQE.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F

from shelfplan.functions import clean as C
from shelfplan.functions import dates as D
from shelfplan.operators.latest import latest_rows
from shelfplan.operators.merge import tolerance_guard, upsert
from shelfplan.plans.masters import article_master, franchise_master
from shelfplan.sources import snapshots
from shelfplan.sources.tables import Tables

RUN_DATE = "2024-07-01"
DATA_DATE = "2022-01-01"
QTY = "decimal(38,8)"


def billing_lines(sales_extract: DataFrame) -> DataFrame:
    """Typed billing lines: cleaned codes, business date, quantity and value (blank as 0)."""
    return sales_extract.select(
        C.blank_to_null("billing_no").alias("billing_no"),
        F.trim("sale_order").alias("sales_order_id"),
        C.sales_article_code("article_id").alias("article_code"),
        F.trim("soff").alias("franchise_code"),
        F.col("soff").alias("soff_raw"),
        C.parse_date("create_date").alias("data_date"),
        C.parse_number_or_zero("sale_qty").alias("qty"),
        C.parse_number_or_zero("net_inc_tax").alias("value"),
        C.is_blank("article_id").alias("_blank_article"),
        C.is_blank("soff").alias("_blank_shop"),
        C.is_blank("sale_order").alias("_blank_order"),
    )


def sales_slice(lines: DataFrame, data_date, run_date, recheck_days: int = 0, sla_days: int = 0) -> DataFrame:
    lo = D.to_date(data_date) - dt.timedelta(days=recheck_days)
    hi = D.to_date(run_date) - dt.timedelta(days=sla_days)
    return lines.filter(F.col("data_date").between(F.lit(lo), F.lit(hi)))


def valid_sales(lines: DataFrame) -> DataFrame:
    """Lines with an article and a shop and no negative number (returns are left out)."""
    return lines.filter(~F.col("_blank_article") & ~F.col("_blank_shop")
                        & (F.col("qty") >= 0) & (F.col("value") >= 0))


def _with_calendar(df: DataFrame) -> DataFrame:
    return (df.withColumn("day", F.dayofmonth("data_date"))
              .withColumn("start_of_week", D.week_start("data_date"))
              .withColumn("start_of_month", D.month_start("data_date")))


def daily_sales(sales_extract: DataFrame, master: DataFrame, data_date=DATA_DATE, run_date=RUN_DATE,
                recheck_days: int = 0, sla_days: int = 0) -> DataFrame:
    """Daily quantity and value per known article and shop over the date slice."""
    lines = sales_slice(billing_lines(sales_extract), data_date, run_date, recheck_days, sla_days)
    return daily_from_lines(lines, master)


def daily_sales_from_landed(spark: SparkSession, landed_path: str, master: DataFrame, data_date=DATA_DATE,
                            run_date=RUN_DATE, recheck_days: int = 0, sla_days: int = 0) -> DataFrame:
    """Daily sales from typed billing lines landed by month (see ``land_billing_lines``).

    The slice becomes a filter on the month partition column, so only the
    months of the slice are read.
    """
    lo = D.to_date(data_date) - dt.timedelta(days=recheck_days)
    hi = D.to_date(run_date) - dt.timedelta(days=sla_days)
    lines = (spark.read.parquet(landed_path)
             .filter(F.col("start_of_month").between(F.lit(D.first_of_month(lo)), F.lit(D.first_of_month(hi))))
             .drop("start_of_month"))
    return daily_from_lines(sales_slice(lines, lo, hi), master)


def land_billing_lines(sales_extract: DataFrame, out_path: str) -> None:
    """Write typed billing lines partitioned by business month.

    No repartition by month: every task writes its own rows per month
    (sorted within the task to keep one open file at a time), so a busy
    month never lands in a single task.
    """
    lines = billing_lines(sales_extract).withColumn("start_of_month", D.month_start("data_date"))
    (lines.sortWithinPartitions("start_of_month").write.mode("overwrite")
     .partitionBy("start_of_month").parquet(out_path))


def of_known_articles(rows: DataFrame, master: DataFrame) -> DataFrame:
    """The rows whose article is in the master.

    Spark would move a semi join below the sums that ``rows`` come from and send every line of a busy article to one
    task; an inner join stays behind them. Only the article codes are held in memory, the rows stream past them.
    """
    return rows.join(master.select("article_code").distinct().hint("shuffle_hash"), on="article_code")


def dealt_groups(rows: DataFrame, *keys: str) -> GroupedData:
    """``rows`` grouped by ``keys`` after they are dealt out by all of these keys.

    Rows of known articles lie together by article. Spark would sum them up where they lie, and one task would hold the
    sums of all shops and days of a busy article.
    """
    return rows.repartition(*keys).groupBy(*keys)


def daily_from_lines(lines: DataFrame, master: DataFrame) -> DataFrame:
    lines = valid_sales(lines)
    agg = lines.groupBy("article_code", "franchise_code", "data_date").agg(
        F.sum("qty").cast(QTY).alias("actual_sales_qty"),
        F.sum("value").cast(QTY).alias("actual_sales_value"))
    known = of_known_articles(agg, master)
    return _with_calendar(known.withColumn(
        "actual_sales_price", C.safe_ratio(F.col("actual_sales_value"), F.col("actual_sales_qty"))
    )).select("article_code", "franchise_code", "data_date", "actual_sales_qty", "actual_sales_value",
              "actual_sales_price", "day", "start_of_week", "start_of_month")


def sales_without_master(sales_extract: DataFrame, master: DataFrame, data_date=DATA_DATE, run_date=RUN_DATE,
                         recheck_days: int = 0, sla_days: int = 0) -> DataFrame:
    """Daily sales of article codes unknown to the master, returns included."""
    lines = sales_slice(billing_lines(sales_extract), data_date, run_date, recheck_days, sla_days)
    lines = lines.filter(~F.col("_blank_article"))
    agg = lines.groupBy("article_code", F.col("soff_raw").alias("franchise_code"), "data_date").agg(
        F.sum("qty").cast(QTY).alias("actual_sales_qty"),
        F.sum("value").cast(QTY).alias("actual_sales_value"))
    unknown = agg.join(master.select("article_code"), on="article_code", how="left_anti")
    return unknown.select(
        "article_code", "franchise_code", "data_date", "actual_sales_qty", "actual_sales_value",
        C.safe_ratio(F.col("actual_sales_value"), F.col("actual_sales_qty")).alias("actual_sales_price"),
        D.month_start("data_date").alias("start_of_month"))


def monthly_sales_category(daily: DataFrame, master: DataFrame, data_date=DATA_DATE, run_date=RUN_DATE,
                           sla_months: int = 0) -> DataFrame:
    """Monthly quantity and value per top category."""
    lo = D.first_of_month(D.to_date(data_date))
    hi = D.add_months(D.first_of_month(D.to_date(run_date)), -sla_months)
    rows = daily.filter(F.col("start_of_month").between(F.lit(lo), F.lit(hi)))
    pre = rows.groupBy("article_code", "start_of_month").agg(
        F.sum("actual_sales_qty").alias("q"), F.sum("actual_sales_value").alias("v"))
    j = pre.join(master.select("article_code", "cat_mch3_code"), on="article_code", how="inner")
    return j.groupBy("cat_mch3_code", "start_of_month").agg(
        F.sum("q").cast(QTY).alias("actual_sales_qty"), F.sum("v").cast(QTY).alias("actual_sales_value")
    ).select("cat_mch3_code", "actual_sales_qty", "actual_sales_value", "start_of_month")


def article_shop_mapping(daily: DataFrame, master: DataFrame, run_date=RUN_DATE, search_weeks: int = 5) -> DataFrame:
    """Article-shop pairs sold within the last ``search_weeks`` weeks before the run date."""
    run = D.to_date(run_date)
    lo = run - dt.timedelta(weeks=search_weeks)
    recent = daily.filter((F.col("data_date") >= F.lit(lo)) & (F.col("data_date") < F.lit(run)))
    pairs = recent.groupBy("article_code", "franchise_code").agg(F.max("data_date").alias("last_sales_date"))
    return pairs.join(master.select("article_code", "cat_mch3_code", "brand"), on="article_code", how="left").select(
        "article_code", "franchise_code", "cat_mch3_code", "brand", "last_sales_date")


# --------------------------------------------------------------------------- sales orders

def order_lines(order_extract: DataFrame, data_date=DATA_DATE, run_date=RUN_DATE) -> DataFrame:
    """Newest version of each order line in the slice, exact repeats once.

    Rows are dealt out by order line once, which serves both the removal of repeats and the choice of the newest version.
    """
    line = ["_so", "_item"]
    o = (order_extract.filter(~C.is_blank("sale_order"))
         .withColumn("_so", F.trim("sale_order")).withColumn("_item", F.coalesce(F.trim("item_number"), F.lit("")))
         .repartition(*line).distinct()
         .withColumn("_lud", C.parse_date("last_update_date")))
    newest = latest_rows(o, line, ["_lud"])
    lines = newest.select(
        F.trim("soff").alias("franchise_code"),
        C.sales_article_code("article_id").alias("article_code"),
        F.col("_so").alias("sales_order_id"),
        C.parse_date("trans_date").alias("data_date"),
        C.parse_number_or_zero("sale_qty").alias("qty"),
        C.parse_number_or_zero("net_inc_tax").alias("value"),
        C.is_blank("soff").alias("_bs"), C.is_blank("article_id").alias("_ba"))
    return lines.filter(~F.col("_bs") & ~F.col("_ba") & F.col("data_date").between(
        F.lit(D.to_date(data_date)), F.lit(D.to_date(run_date))))


def _order_sums(lines: DataFrame) -> DataFrame:
    return lines.groupBy("franchise_code", "article_code", "sales_order_id", "data_date").agg(
        F.sum("qty").cast(QTY).alias("sales_order_qty"), F.sum("value").cast(QTY).alias("sales_order_value"))


def sales_orders_article(order_extract: DataFrame, master: DataFrame, data_date=DATA_DATE,
                         run_date=RUN_DATE) -> DataFrame:
    sums = _order_sums(order_lines(order_extract, data_date, run_date))
    return sums.join(master.select("article_code"), on="article_code", how="left_semi").select(
        "franchise_code", "article_code", "sales_order_id", "data_date", "sales_order_qty", "sales_order_value")


def sales_orders_without_master(order_extract: DataFrame, master: DataFrame, data_date=DATA_DATE,
                                run_date=RUN_DATE) -> DataFrame:
    sums = _order_sums(order_lines(order_extract, data_date, run_date))
    return sums.join(master.select("article_code"), on="article_code", how="left_anti").select(
        "sales_order_id", "franchise_code", "article_code", "data_date", "sales_order_qty", "sales_order_value")


def billed_order_lines(sales_extract: DataFrame) -> DataFrame:
    """Billing lines that refer to a sales order, with non-negative numbers."""
    lines = billing_lines(sales_extract)
    return valid_sales(lines).filter(~F.col("_blank_order"))


def open_order_residue(orders: DataFrame, sales_extract: DataFrame, run_date=RUN_DATE) -> DataFrame:
    """Order rows that no billing line (up to the run date) has consumed."""
    billed = billed_order_lines(sales_extract).filter(F.col("data_date") <= F.lit(D.to_date(run_date)))
    consumed = billed.select("sales_order_id", "franchise_code", "article_code").distinct()
    return orders.join(consumed, on=["sales_order_id", "franchise_code", "article_code"], how="left_anti").select(
        "franchise_code", "article_code", "sales_order_id", "data_date", "sales_order_qty", "sales_order_value")


def match_billing_to_orders(sales_extract: DataFrame, orders: DataFrame, master: DataFrame,
                            data_date=DATA_DATE, run_date=RUN_DATE) -> DataFrame:
    """First billing day of each order line, flagged and linked to its order date.

    The first day is a minimum over the billing days of one order line,
    taken after the lines are summed up to days, so a window holds at most
    one row for each day of the slice. Billing lines are dealt out by order
    line once, which serves the sums, the window and the join to the orders.
    """
    keys = ["sales_order_id", "franchise_code", "article_code"]
    billed = billed_order_lines(sales_extract).filter(F.col("data_date").between(
        F.lit(D.to_date(data_date)), F.lit(D.to_date(run_date))))
    groups = billed.repartition(*keys).groupBy(*keys, "data_date").agg(
        F.sum("qty").cast(QTY).alias("actual_sales_qty"), F.sum("value").cast(QTY).alias("actual_sales_value"))
    groups = groups.withColumn("_first", F.min("data_date").over(Window.partitionBy(*keys)))
    order_date = orders.groupBy(*keys).agg(F.max("data_date").alias("_order_date"))
    j = of_known_articles(groups.join(order_date, on=keys, how="left"), master)
    is_first = F.col("data_date") == F.col("_first")
    return j.select(
        *keys, "data_date", "actual_sales_qty", "actual_sales_value",
        F.when(is_first & F.col("_order_date").isNotNull(), 1).otherwise(0).cast("int").alias("actual_sales_order_flag"),
        F.when(is_first, F.col("_order_date")).alias("actual_sales_order_date"))


MATCH_KEYS = ["sales_order_id", "franchise_code", "article_code", "data_date"]


# A stored first-billing flag is only raised, and a stored order date stays.
KEEP_FIRST_BILLING = {
    "actual_sales_order_flag": lambda t, s: F.greatest(t("actual_sales_order_flag"), s("actual_sales_order_flag")),
    "actual_sales_order_date": lambda t, s: F.coalesce(t("actual_sales_order_date"), s("actual_sales_order_date")),
}


def settle_orders(orders: DataFrame, matches: DataFrame, store: str) -> DataFrame:
    """Merge orders and billing matches into the tables ``billing_to_orders`` and ``order_residue``; returns the changed matches.

    The residue holds the orders that no billing has matched so far: new orders enter it, and orders
    matched in this run or an earlier one leave it. Both tables change at once or not at all.
    """
    spark, line = orders.sparkSession, ["sales_order_id", "franchise_code", "article_code"]
    sums_differ = tolerance_guard(["actual_sales_qty", "actual_sales_value"])

    def guard(t, s):
        return sums_differ(t, s) | (t("actual_sales_order_flag") < s("actual_sales_order_flag"))

    billed, residue = (snapshots.read(spark, store, name) for name in ("billing_to_orders", "order_residue"))
    written, changed = snapshots.merge(matches, store, "billing_to_orders", MATCH_KEYS, guard, snapshots.month_part("data_date"),
                                       set_exprs=KEEP_FIRST_BILLING)
    unbilled = orders if residue is None else upsert(residue, orders, MATCH_KEYS).table
    for settled in (matches, billed):
        if settled is not None:
            unbilled = unbilled.join(settled.select(*line), on=line, how="left_anti")
    left = snapshots.write(unbilled, store, "order_residue", snapshots.month_part("data_date"), replaced=None)
    snapshots.publish(spark, store, *filter(None, [written, left]))
    return changed


def order_counts(matched: DataFrame) -> DataFrame:
    """Orders fulfilled per article, shop and day (sum of first-billing flags)."""
    return dealt_groups(matched, "article_code", "franchise_code", "data_date").agg(
        F.sum("actual_sales_order_flag").cast("bigint").alias("actual_sales_order_count"))


# --------------------------------------------------------------------------- queries over a table folder

class SalesInputs:
    """Shared derivations of one table folder used by many queries."""

    def __init__(self, spark: SparkSession, base: str):
        self.t = Tables(spark, base)
        self.spark = spark

    @property
    def master(self) -> DataFrame:
        return article_master(self.t.article_extract)

    def daily(self, **kw) -> DataFrame:
        return daily_sales(self.t.sales_extract, self.master, **kw)

    @property
    def shops(self) -> DataFrame:
        return franchise_master(self.t.tier_caps)

    def orders(self) -> DataFrame:
        return sales_orders_article(self.t.order_extract, self.master)

    def monthly_category(self) -> DataFrame:
        return monthly_sales_category(self.daily(), self.master)


DAILY_COLUMNS = ["article_code", "franchise_code", "data_date", "actual_sales_qty", "actual_sales_value",
                 "actual_sales_price", "day", "start_of_week", "start_of_month"]


def daily_sales_article_query(spark: SparkSession, base: str) -> DataFrame:
    return SalesInputs(spark, base).daily()


def sales_without_master_query(spark: SparkSession, base: str) -> DataFrame:
    s = SalesInputs(spark, base)
    return sales_without_master(s.t.sales_extract, s.master)


def monthly_sales_category_query(spark: SparkSession, base: str) -> DataFrame:
    return SalesInputs(spark, base).monthly_category()


def article_shop_mapping_query(spark: SparkSession, base: str) -> DataFrame:
    s = SalesInputs(spark, base)
    return article_shop_mapping(s.daily(), s.master)


def sales_orders_article_query(spark: SparkSession, base: str) -> DataFrame:
    return SalesInputs(spark, base).orders()


def sales_orders_without_master_query(spark: SparkSession, base: str) -> DataFrame:
    s = SalesInputs(spark, base)
    return sales_orders_without_master(s.t.order_extract, s.master)


def open_order_residue_query(spark: SparkSession, base: str) -> DataFrame:
    s = SalesInputs(spark, base)
    return open_order_residue(s.orders(), s.t.sales_extract)


def match_billing_to_orders_query(spark: SparkSession, base: str) -> DataFrame:
    s = SalesInputs(spark, base)
    return match_billing_to_orders(s.t.sales_extract, s.orders(), s.master)


def daily_returns(sales_extract: DataFrame, data_date=DATA_DATE, run_date=RUN_DATE) -> DataFrame:
    """Returned quantity and value per article, shop and day (lines with a negative number).

    Daily sales leave these lines out; this job keeps them visible, as
    positive amounts, for follow-up of return rates.
    """
    lines = sales_slice(billing_lines(sales_extract), data_date, run_date)
    ret = lines.filter(~F.col("_blank_article") & ~F.col("_blank_shop") & ((F.col("qty") < 0) | (F.col("value") < 0)))
    return ret.groupBy("article_code", "franchise_code", "data_date").agg(
        (-F.sum("qty")).cast(QTY).alias("return_qty"), (-F.sum("value")).cast(QTY).alias("return_value"),
        F.count(F.lit(1)).alias("return_lines"))


def shop_month_kpis(sales_extract: DataFrame, master: DataFrame, data_date=DATA_DATE, run_date=RUN_DATE) -> DataFrame:
    """Per shop and month: sales value and quantity, distinct articles sold and distinct bills.

    Distinct counts are exact; Spark de-duplicates (shop, month, code) map-side
    before the shuffle, so a busy shop costs one row per distinct code per task.
    """
    lines = valid_sales(sales_slice(billing_lines(sales_extract), data_date, run_date))
    lines = lines.join(master.select("article_code"), on="article_code", how="left_semi")
    m = lines.withColumn("start_of_month", D.month_start("data_date"))
    return m.groupBy("franchise_code", "start_of_month").agg(
        F.sum("value").cast(QTY).alias("actual_sales_value"), F.sum("qty").cast(QTY).alias("actual_sales_qty"),
        F.countDistinct("article_code").alias("articles"), F.countDistinct("billing_no").alias("bills"))


def shop_month_kpis_query(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return shop_month_kpis(t.sales_extract, article_master(t.article_extract))


def sales_returns_daily_query(spark: SparkSession, base: str) -> DataFrame:
    return daily_returns(Tables(spark, base).sales_extract)
