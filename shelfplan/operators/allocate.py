"""Top-down allocation of a monthly amount by day-of-month sales shares.

A category (or category-by-shop) amount T(g, m) for month m is spread over
the article-shop pairs of the group by their average sales on each day of
the month in a history window:

    avg(a, s, d)  = sales on days with day-of-month d / calendar days with that d
    prop(a, s, d) = avg / sum of avg over the group          (kept when > 0)
    alloc         = T(g, m) * prop / sum of prop over the days d that month m has

so the allocations of (g, m) add up to T(g, m). The per-group sums are
aggregates over the small (group, day) grain, and the month factors
T / sum(prop) are joined to the large share table as a broadcast of
(groups x months) rows, so a hot group never becomes one giant window
partition.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfplan.functions import dates as D


def day_counts(spark: SparkSession, first_month: dt.date, last_month: dt.date) -> DataFrame:
    """Number of calendar days with each day-of-month in the months first..last."""
    end = D.add_months(last_month, 1) - dt.timedelta(days=1)
    days = spark.range(1).select(F.explode(F.sequence(
        F.lit(first_month).cast("date"), F.lit(end).cast("date"), F.expr("interval 1 day"))).alias("d"))
    return days.groupBy(F.dayofmonth("d").alias("day")).agg(F.count(F.lit(1)).alias("n_days"))


def day_shares(history: DataFrame, group_cols: Sequence[str], counts: DataFrame,
               value_col: str = "actual_sales_value", bounded_groups: bool | None = None) -> DataFrame:
    """prop(group, article, shop, day) from daily history rows; only prop > 0 kept.

    The group totals are one row per group. When the groups are top
    categories alone (one-letter codes, a fixed bound) the totals are
    broadcast, so a hot category is never gathered in one join partition;
    for wider groups AQE chooses the join from runtime sizes.
    """
    g = list(group_cols)
    if bounded_groups is None:
        bounded_groups = g == ["cat_mch3_code"]
    item = list(dict.fromkeys([*g, "article_code", "franchise_code"]))
    sums = history.groupBy(*item, "day").agg(F.sum(value_col).cast("double").alias("_v"))
    avg = sums.join(F.broadcast(counts), on="day", how="inner").withColumn("avg", F.col("_v") / F.col("n_days"))
    tot = avg.groupBy(*g).agg(F.sum("avg").alias("_tot"))
    prop = avg.join(F.broadcast(tot) if bounded_groups else tot, on=g, how="inner").withColumn(
        "prop", F.when(F.col("_tot") != 0, F.col("avg") / F.col("_tot")).otherwise(F.lit(0.0)))
    return prop.filter(F.col("prop") > 0).select(*item, "day", "avg", "prop")


def allocate(shares: DataFrame, amounts: DataFrame, group_cols: Sequence[str], month_col: str,
             amount_col: str, out_col: str, broadcast_amounts: bool = True) -> DataFrame:
    """Daily allocations alloc(group, article, shop, date) of the monthly amounts.

    ``amounts`` holds (group_cols, month_col, amount_col). Output columns:
    group_cols, article_code, franchise_code, data_date, month, ``out_col``
    and the share columns (day, avg, prop).
    """
    g = list(group_cols)
    per_day = shares.groupBy(*g, "day").agg(F.sum("prop").alias("_pd"))
    amt = amounts.select(*g, F.col(month_col).alias("_m"), F.col(amount_col).cast("double").alias("_t"))
    amt = amt.filter(F.col("_t").isNotNull())
    amt = amt.withColumn("_last", F.dayofmonth(F.last_day("_m")))
    kept = amt.join(per_day, on=g, how="inner").filter(F.col("day") <= F.col("_last"))
    factor = kept.groupBy(*g, "_m", "_t", "_last").agg(F.sum("_pd").alias("_p")).withColumn(
        "_f", F.when(F.col("_p") != 0, F.col("_t") / F.col("_p")))
    factor = factor.select(*g, "_m", "_last", "_f")
    fac = F.broadcast(factor) if broadcast_amounts else factor
    j = shares.join(fac, on=g, how="inner").filter(F.col("day") <= F.col("_last"))
    return j.select(
        *g, "article_code", "franchise_code", "day", "avg", "prop",
        F.date_add(F.col("_m"), F.col("day") - 1).alias("data_date"),
        F.col("_m").alias("month"),
        (F.col("prop") * F.col("_f")).alias(out_col))


def weekly(alloc: DataFrame, value_col: str, week_name: str, month_name: str,
           extra_sums: dict[str, object] | None = None) -> DataFrame:
    """Sum daily allocations per article, shop, Monday week and month."""
    aggs = [F.sum(value_col).alias(value_col)]
    for name, expr in (extra_sums or {}).items():
        aggs.append(F.sum(expr).alias(name))
    return alloc.groupBy("article_code", "franchise_code", D.week_start("data_date").alias(week_name),
                         F.col("month").alias(month_name)).agg(*aggs)
