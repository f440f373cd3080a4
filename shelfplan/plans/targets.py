"""Sales target jobs: current and previous targets, category-by-shop split, article allocation.

Target batches arrive as rows with one ``update_date`` per batch. Replaying
them in order on a keyed store gives, per (code, month): the latest batch
time, the current target (the newest non-zero value) and the previous one
(the newest non-zero value before the latest batch). Those three are plain
grouped aggregates, so the replay needs no loop and no ordering window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfplan.functions import clean as C
from shelfplan.functions import dates as D
from shelfplan.operators.allocate import allocate, day_counts, day_shares, weekly
from shelfplan.operators.persist import memoized
from shelfplan.plans.masters import article_master, franchise_master
from shelfplan.plans.sales import RUN_DATE, daily_sales
from shelfplan.sources.tables import Tables


def current_previous(targets: DataFrame, level: str, code_name: str) -> DataFrame:
    """Final state after replaying the target batches of one level in time order."""
    t = targets.filter(F.col("target_level") == level).select(
        F.trim("code").alias(code_name), "start_of_month", "update_date",
        F.col("sales_target_value").cast(C.AMOUNT).alias("v"))
    keys = [code_name, "start_of_month"]
    batch = t.groupBy(*keys, "update_date").agg(F.max("v").alias("v"))
    last = batch.groupBy(*keys).agg(F.max("update_date").alias("_last"))
    b = batch.join(last, on=keys, how="inner")
    setting = F.col("v").isNotNull() & (F.col("v") != 0)
    agg = b.groupBy(*keys).agg(
        F.max("_last").alias("update_date"),
        F.max_by(F.when(setting, F.col("v")), F.when(setting, F.col("update_date"))).alias("current_target"),
        F.max_by(F.when(setting & (F.col("update_date") < F.col("_last")), F.col("v")),
                 F.when(setting & (F.col("update_date") < F.col("_last")), F.col("update_date"))).alias("previous_target"),
    )
    return agg.select(*keys, F.col("current_target").cast(C.AMOUNT).alias("current_target"),
                      F.col("previous_target").cast(C.AMOUNT).alias("previous_target"), "update_date")


def category_shop_target(cat: DataFrame, shop: DataFrame) -> DataFrame:
    """Category target of a month split over shops by their share of the month's shop targets."""
    month_total = shop.groupBy("start_of_month").agg(F.sum("current_target").cast("double").alias("_tot"))
    s = shop.join(F.broadcast(month_total), on="start_of_month", how="inner").withColumn(
        "_share", F.coalesce(F.when(F.col("_tot") != 0, F.col("current_target").cast("double") / F.col("_tot")),
                             F.lit(0.0)))
    # Category targets are (one-letter categories x months): a fixed bound, broadcast so the
    # few month keys never gather the shop rows of a month in one join partition.
    c = cat.select("cat_mch3_code", "start_of_month", F.col("current_target").cast("double").alias("_c"))
    return s.select("franchise_code", "start_of_month", "_share").join(
        F.broadcast(c), on="start_of_month", how="inner").select(
        "cat_mch3_code", "franchise_code", "start_of_month", (F.col("_c") * F.col("_share")).alias("sales_target_value"))


def history_window(run_date, start: int, end: int, sla_months: int = 0) -> tuple[dt.date, dt.date]:
    """First and last month of the share history: months run-sla-start .. run-sla-end."""
    m = D.add_months(D.first_of_month(D.to_date(run_date)), -sla_months)
    return D.add_months(m, -start), D.add_months(m, -end)


def share_history(daily: DataFrame, master: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    h = daily.filter(F.col("start_of_month").between(F.lit(first), F.lit(last)))
    return h.join(master.select("article_code", "cat_mch3_code"), on="article_code", how="inner")


def allocate_category_target(spark: SparkSession, daily: DataFrame, master: DataFrame, cat_targets: DataFrame,
                             run_date=RUN_DATE, window=(2, 0), sla_months: int = 0) -> DataFrame:
    first, last = history_window(run_date, *window, sla_months)
    shares = day_shares(share_history(daily, master, first, last), ["cat_mch3_code"], day_counts(spark, first, last))
    amounts = cat_targets.select("cat_mch3_code", "start_of_month", "current_target")
    alloc = allocate(shares, amounts, ["cat_mch3_code"], "start_of_month", "current_target", "sales_target_value")
    return weekly(alloc, "sales_target_value", "start_of_week", "start_of_month").select(
        "article_code", "franchise_code", "start_of_week", "start_of_month", "sales_target_value")


def allocate_category_shop_target(spark: SparkSession, daily: DataFrame, master: DataFrame, cs_targets: DataFrame,
                                  run_date=RUN_DATE, window=(2, 0), sla_months: int = 0) -> DataFrame:
    first, last = history_window(run_date, *window, sla_months)
    shares = day_shares(share_history(daily, master, first, last), ["cat_mch3_code", "franchise_code"],
                        day_counts(spark, first, last))
    alloc = allocate(shares, cs_targets, ["cat_mch3_code", "franchise_code"], "start_of_month",
                     "sales_target_value", "sales_target_value", broadcast_amounts=False)
    return weekly(alloc, "sales_target_value", "start_of_week", "start_of_month").select(
        "article_code", "franchise_code", "start_of_week", "start_of_month", "sales_target_value")


def opening_shop_target(cat: DataFrame, opening: DataFrame) -> DataFrame:
    """Month targets of shops about to open, split over the categories by the category targets of the month."""
    total = cat.groupBy("start_of_month").agg(F.sum("current_target").cast("double").alias("_total"))
    mix = cat.join(total, "start_of_month").select(
        "cat_mch3_code", "start_of_month", F.try_divide(F.col("current_target").cast("double"), F.col("_total")).alias("_share"))
    return opening.join(mix, "start_of_month").select(
        "cat_mch3_code", "franchise_code", "start_of_month", (F.col("current_target").cast("double") * F.col("_share")).alias("sales_target_value"))


def allocate_new_shop_target(spark: SparkSession, daily: DataFrame, master: DataFrame, cs_targets: DataFrame,
                             run_date=RUN_DATE, window=(2, 0), sla_months: int = 0) -> DataFrame:
    """Targets of (category, shop) pairs without history, spread by category-wide article shares.

    The shop takes the day shares of each article across all shops of the
    category (shops pooled), so a new shop gets the category's assortment. The shares are summed
    up to weeks before they meet the shops, and meet them week by week, so that no task gets a whole category.
    """
    first, last = history_window(run_date, *window, sla_months)
    hist = share_history(daily, master, first, last)
    with_history = hist.select("cat_mch3_code", "franchise_code").distinct()
    new_pairs = (cs_targets.filter("sales_target_value is not null")
                 .join(with_history, on=["cat_mch3_code", "franchise_code"], how="left_anti"))
    pooled = hist.withColumn("franchise_code", F.lit(None).cast("string"))
    shares = day_shares(pooled, ["cat_mch3_code"], day_counts(spark, first, last))
    days = (new_pairs.select("start_of_month").distinct()
            .withColumn("date", F.explode(F.sequence("start_of_month", F.last_day("start_of_month"))))
            .select("start_of_month", F.dayofmonth("date").alias("day"), D.week_start("date").alias("start_of_week")))
    weeks = shares.join(days, "day").groupBy("cat_mch3_code", "start_of_month", "start_of_week", "article_code").agg(
        F.sum("prop").alias("_share"))
    totals = weeks.groupBy("cat_mch3_code", "start_of_month").agg(F.sum("_share").alias("_total"))
    of_week = (new_pairs.join(totals, ["cat_mch3_code", "start_of_month"])
               .join(days.select("start_of_month", "start_of_week").distinct(), "start_of_month"))
    return weeks.join(of_week, ["cat_mch3_code", "start_of_month", "start_of_week"]).select(
        "article_code", "franchise_code", "start_of_week", "start_of_month",
        (F.col("sales_target_value") * F.col("_share") / F.col("_total")).alias("sales_target_value"))


# --------------------------------------------------------------------------- queries over a table folder

class TargetInputs:
    """Inputs of the target jobs of one table folder, each computed once."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.t = Tables(spark, base)

    @property
    def master(self):
        return self.article_master()

    @memoized
    def article_master(self):
        return article_master(self.t.article_extract)

    @memoized
    def daily(self):
        return daily_sales(self.t.sales_extract, self.master)

    def category(self):
        return current_previous(self.t.sales_targets, "mch3", "cat_mch3_code")

    def shop(self):
        return current_previous(self.t.sales_targets, "fc", "franchise_code")

    def category_shop(self):
        return category_shop_target(self.category(), self.shop())

    def opening(self):
        return opening_shop_target(self.category(), current_previous(self.t.opening_targets, "fc", "franchise_code"))

    def article_from_category_shop(self):
        return allocate_category_shop_target(self.spark, self.daily(), self.master, self.category_shop())


def category_target_current_previous(spark: SparkSession, base: str) -> DataFrame:
    return TargetInputs(spark, base).category()


def shop_target_current_previous(spark: SparkSession, base: str) -> DataFrame:
    return TargetInputs(spark, base).shop()


def category_shop_target_query(spark: SparkSession, base: str) -> DataFrame:
    return TargetInputs(spark, base).category_shop()


def article_target_from_category(spark: SparkSession, base: str) -> DataFrame:
    ti = TargetInputs(spark, base)
    return allocate_category_target(spark, ti.daily(), ti.master, ti.category())


def article_target_from_category_shop(spark: SparkSession, base: str) -> DataFrame:
    return TargetInputs(spark, base).article_from_category_shop()


def article_target_new_shops(spark: SparkSession, base: str) -> DataFrame:
    """Weekly article targets of shops about to open and of shops new in a category."""
    ti = TargetInputs(spark, base)
    return allocate_new_shop_target(spark, ti.daily(), ti.master, ti.category_shop().unionByName(ti.opening()))


def report_target_article(spark: SparkSession, base: str) -> DataFrame:
    """Article targets per week and month with category, brand and shop hierarchy."""
    ti = TargetInputs(spark, base)
    rows = ti.article_from_category_shop()
    shops = franchise_master(ti.t.tier_caps).select("franchise_code", "dc_code", "rdc_code")
    j = (rows.join(ti.master.select("article_code", "cat_mch3_code", "brand"), on="article_code", how="left")
         .join(shops, on="franchise_code", how="left"))
    return j.select("article_code", "franchise_code", "dc_code", "rdc_code", "cat_mch3_code", "brand",
                    "start_of_week", D.week_sync("start_of_week", "start_of_month").alias("start_of_week_sync"),
                    "start_of_month", "sales_target_value")
