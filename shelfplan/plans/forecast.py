"""Forecast jobs: monthly category forecast, article allocation, planner adjustments.

The category forecast fits a handful of small time-series models per top
category. A series is one value per month, so one category is a few dozen
rows; Spark groups the series by category and ``applyInPandas`` runs the
numpy models on each group in parallel. Everything around it (series
densification, allocation to article-shop-week, adjustment spreads) is
DataFrame code.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfplan.functions import dates as D
from shelfplan.operators.allocate import allocate, day_counts, day_shares
from shelfplan.operators.persist import memoized
from shelfplan.plans.masters import article_master, franchise_master
from shelfplan.plans.sales import RUN_DATE, article_shop_mapping, daily_sales, monthly_sales_category
from shelfplan.plans.targets import history_window, share_history
from shelfplan.session import ship_package
from shelfplan.sources.payloads import payload_items
from shelfplan.sources.tables import Tables

HORIZON = 12
TEST_MONTHS = 6
TOP_MODELS = 3


# --------------------------------------------------------------------------- models (numpy, one series)

def _flat(level: float, h: int) -> np.ndarray:
    return np.full(h, level, dtype=float)


def sma(y: np.ndarray, h: int, k: int) -> np.ndarray:
    return _flat(float(np.mean(y[-k:])), h)


def wma(y: np.ndarray, h: int, k: int) -> np.ndarray:
    w = np.arange(1, min(k, len(y)) + 1, dtype=float)
    return _flat(float(np.dot(y[-len(w):], w) / w.sum()), h)


def ses(y: np.ndarray, h: int, alpha: float) -> np.ndarray:
    level = y[0]
    for v in y[1:]:
        level = alpha * v + (1 - alpha) * level
    return _flat(float(level), h)


def holt(y: np.ndarray, h: int, alpha: float, beta: float, damping: float = 0.9) -> np.ndarray:
    level, trend = y[0], (y[1] - y[0]) if len(y) > 1 else 0.0
    for v in y[1:]:
        prev = level
        level = alpha * v + (1 - alpha) * (level + damping * trend)
        trend = beta * (level - prev) + (1 - beta) * damping * trend
    steps = np.cumsum(damping ** np.arange(1, h + 1))
    return level + steps * trend


def holt_winters(y: np.ndarray, h: int, alpha: float = 0.3, beta: float = 0.1, gamma: float = 0.2,
                 period: int = 12) -> np.ndarray:
    if len(y) < 2 * period:
        return holt(y, h, alpha, beta)
    season = y[:period] - y[:period].mean()
    level, trend = y[:period].mean(), (y[period:2 * period].mean() - y[:period].mean()) / period
    seas = list(season)
    for i, v in enumerate(y):
        s = seas[i]
        prev = level
        level = alpha * (v - s) + (1 - alpha) * (level + trend)
        trend = beta * (level - prev) + (1 - beta) * trend
        seas.append(gamma * (v - level) + (1 - gamma) * s)
    n = len(y)
    return np.array([level + (k + 1) * trend + seas[n + (k % period)] for k in range(h)])


# Candidate models by name: moving averages and exponential smoothing variants.
MODELS = {
    "sma3": lambda y, h: sma(y, h, 3),
    "sma6": lambda y, h: sma(y, h, 6),
    "wma3": lambda y, h: wma(y, h, 3),
    "wma6": lambda y, h: wma(y, h, 6),
    "ema3": lambda y, h: ses(y, h, 2 / (3 + 1)),
    "ema6": lambda y, h: ses(y, h, 2 / (6 + 1)),
    "ses": lambda y, h: ses(y, h, 0.3),
    "holt": lambda y, h: holt(y, h, 0.5, 0.3),
    "holt_winters": lambda y, h: holt_winters(y, h),
}


def backtest(y: np.ndarray, test: int = TEST_MONTHS) -> list[tuple[str, float]]:
    """Mean absolute error of each model on the last ``test`` months, best first."""
    train, hold = y[:-test], y[-test:]
    errs = [(name, float(np.mean(np.abs(np.clip(fit(train, test), 0, None) - hold)))) for name, fit in MODELS.items()]
    return sorted(errs, key=lambda e: (e[1], e[0]))


def forecast_series(y: np.ndarray, horizon: int = HORIZON, test: int = TEST_MONTHS, top: int = TOP_MODELS):
    ranked = backtest(y, test)
    chosen = [name for name, _ in ranked[:top]]
    preds = np.mean([MODELS[n](y, horizon) for n in chosen], axis=0)
    return np.clip(preds, 0, None), ranked, chosen


# --------------------------------------------------------------------------- Spark plumbing

def monthly_series(monthly: DataFrame, run_date=RUN_DATE, sla_months: int = 1) -> DataFrame:
    """Dense monthly value series per category up to run month - sla; gaps filled with 0."""
    last = D.add_months(D.first_of_month(D.to_date(run_date)), -sla_months)
    m = monthly.filter(F.col("start_of_month") <= F.lit(last)).select(
        "cat_mch3_code", "start_of_month", F.col("actual_sales_value").cast("double").alias("y"))
    span = m.groupBy("cat_mch3_code").agg(F.min("start_of_month").alias("a"), F.max("start_of_month").alias("b"))
    months = span.select("cat_mch3_code", F.explode(F.sequence("a", "b", F.expr("interval 1 month"))).alias("start_of_month"))
    return months.join(m, on=["cat_mch3_code", "start_of_month"], how="left").withColumn(
        "y", F.coalesce("y", F.lit(0.0)))


FORECAST_SCHEMA = "cat_mch3_code string, forecast_month date, forecast_value double"
BACKTEST_SCHEMA = "cat_mch3_code string, model string, mae double, model_rank int, chosen boolean"


def _forecast_group(pdf: pd.DataFrame, horizon: int, test: int, top: int) -> pd.DataFrame:
    pdf = pdf.sort_values("start_of_month")
    if len(pdf) < test + 3:
        return pd.DataFrame({"cat_mch3_code": pd.Series([], dtype=object),
                             "forecast_month": pd.Series([], dtype=object),
                             "forecast_value": pd.Series([], dtype=float)})
    preds, _, _ = forecast_series(pdf["y"].to_numpy(dtype=float), horizon, test, top)
    last = pd.Timestamp(pdf["start_of_month"].iloc[-1])
    months = [(last + pd.DateOffset(months=k + 1)).date() for k in range(horizon)]
    return pd.DataFrame({"cat_mch3_code": pdf["cat_mch3_code"].iloc[0], "forecast_month": months,
                         "forecast_value": preds.astype(float)})


def _backtest_group(pdf: pd.DataFrame, test: int, top: int) -> pd.DataFrame:
    pdf = pdf.sort_values("start_of_month")
    if len(pdf) < test + 3:
        return pd.DataFrame({"cat_mch3_code": pd.Series([], dtype=object), "model": pd.Series([], dtype=object),
                             "mae": pd.Series([], dtype=float), "model_rank": pd.Series([], dtype="int32"),
                             "chosen": pd.Series([], dtype=bool)})
    ranked = backtest(pdf["y"].to_numpy(dtype=float), test)
    return pd.DataFrame({"cat_mch3_code": pdf["cat_mch3_code"].iloc[0], "model": [n for n, _ in ranked],
                         "mae": [e for _, e in ranked], "model_rank": list(range(1, len(ranked) + 1)),
                         "chosen": [i < top for i in range(len(ranked))]})


def category_forecast(series: DataFrame, horizon: int = HORIZON, test: int = TEST_MONTHS,
                      top: int = TOP_MODELS) -> DataFrame:
    ship_package(series.sparkSession)
    return series.groupBy("cat_mch3_code").applyInPandas(
        lambda pdf: _forecast_group(pdf, horizon, test, top), FORECAST_SCHEMA)


def model_backtest(series: DataFrame, test: int = TEST_MONTHS, top: int = TOP_MODELS) -> DataFrame:
    ship_package(series.sparkSession)
    return series.groupBy("cat_mch3_code").applyInPandas(lambda pdf: _backtest_group(pdf, test, top), BACKTEST_SCHEMA)


def allocate_forecast(spark: SparkSession, daily: DataFrame, master: DataFrame, forecast: DataFrame,
                      run_date=RUN_DATE, window=(2, 0), sla_months: int = 0) -> DataFrame:
    """Category forecasts spread to article, shop and week, with unit quantities.

    Quantities are rounded up per day before the weekly sum; the unit price
    is the pair's mean daily price (days above 0.01), else its value/qty.
    """
    first, last = history_window(run_date, *window, sla_months)
    hist = share_history(daily, master, first, last)
    shares = day_shares(hist, ["cat_mch3_code"], day_counts(spark, first, last))
    alloc = allocate(shares, forecast, ["cat_mch3_code"], "forecast_month", "forecast_value", "forecast_value")
    price = hist.groupBy("article_code", "franchise_code").agg(
        F.avg(F.when(F.col("actual_sales_price") > 0.01, F.col("actual_sales_price"))).alias("_p"),
        F.try_divide(F.sum("actual_sales_value").cast("double"), F.sum("actual_sales_qty").cast("double")).alias("_fb"))
    unit = F.coalesce(F.col("_p"), F.when(F.col("_fb") > 0, F.col("_fb")))
    j = alloc.join(price, on=["article_code", "franchise_code"], how="left")
    qty = F.when(unit > 0, F.ceil(F.col("forecast_value") / unit)).otherwise(F.lit(0))
    out = j.groupBy("article_code", "franchise_code", D.week_start("data_date").alias("forecast_week"),
                    F.col("month").alias("forecast_month")).agg(
        F.sum("forecast_value").alias("forecast_value"), F.sum(qty).cast("decimal(38,0)").alias("forecast_qty"))
    return out


def adjustment_overrides(payloads: DataFrame) -> DataFrame:
    """Newest planner override per (sub-category, brand, month) from the ingest requests."""
    items = payload_items(payloads.filter(F.col("target") == "forecast_adjust"),
                          "cat_mch2_code string, brand string, forecast_value_adjust double, forecast_month string")
    items = items.select(
        F.trim("cat_mch2_code").alias("cat_mch2_code"), F.upper(F.trim("brand")).alias("brand"),
        F.to_date(F.trim("forecast_month")).alias("forecast_month"), "forecast_value_adjust",
        "received_at", "payload_id", "item_pos")
    order = F.struct("received_at", "payload_id", "item_pos")
    return items.groupBy("cat_mch2_code", "brand", "forecast_month").agg(
        F.max_by("forecast_value_adjust", order).alias("override"))


def spread_adjustments(forecast_rows: DataFrame, master: DataFrame, overrides: DataFrame) -> DataFrame:
    """Override x the row's share of its (sub-category, brand, month) forecast."""
    f = forecast_rows.join(master.select("article_code", "cat_mch2_code", F.upper("brand").alias("brand")),
                           on="article_code", how="inner")
    keys = ["cat_mch2_code", "brand", "forecast_month"]
    tot = f.groupBy(*keys).agg(F.sum("forecast_value").alias("_tot"))
    j = f.join(F.broadcast(overrides), on=keys, how="inner").join(tot, on=keys, how="inner")
    adj = F.when(F.col("_tot") != 0, F.col("override") * F.col("forecast_value") / F.col("_tot")).otherwise(F.lit(0.0))
    return j.select("article_code", "franchise_code", "forecast_week", "forecast_month",
                    adj.cast("double").alias("forecast_value_adjust"))


# --------------------------------------------------------------------------- queries over a table folder

def every_week(forecast_rows: DataFrame, mapping: DataFrame, run_date=RUN_DATE, months: int = HORIZON) -> DataFrame:
    """The forecast of every article and shop in ``mapping`` for each week of the next months, 0 where there is none.

    A week that spans two months has a row in each, as in the forecast itself.
    """
    first = D.first_of_month(D.to_date(run_date))
    days = [first + dt.timedelta(days=n) for n in range((D.add_months(first, months) - first).days)]
    periods = sorted({(day - dt.timedelta(days=day.weekday()), day.replace(day=1)) for day in days})
    calendar = F.array(*[F.struct(F.lit(week).alias("forecast_week"), F.lit(month).alias("forecast_month")) for week, month in periods])
    pair = ["article_code", "franchise_code"]
    weeks = mapping.select(*pair).distinct().select(*pair, F.inline(calendar))
    values = forecast_rows.groupBy(*pair, "forecast_week", "forecast_month").agg(F.sum("forecast_value").alias("forecast_value"))
    return weeks.join(values, [*pair, "forecast_week", "forecast_month"], "left").withColumn(
        "forecast_value", F.coalesce("forecast_value", F.lit(0.0)))


class ForecastInputs:
    """Inputs of the forecast jobs of one table folder, each computed once."""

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

    def monthly(self):
        return monthly_sales_category(self.daily(), self.master)

    def series(self):
        return monthly_series(self.monthly())

    @memoized
    def category(self):
        return category_forecast(self.series())

    @memoized
    def article(self):
        return allocate_forecast(self.spark, self.daily(), self.master, self.category())

    def adjusted(self):
        return spread_adjustments(self.article(), self.master, adjustment_overrides(self.t.payloads))

    def published(self):
        """Article forecast rows with adjustments applied and the hierarchy attached."""
        rows = self.article()
        adj = self.adjusted()
        keys = ["article_code", "franchise_code", "forecast_week", "forecast_month"]
        j = rows.join(adj, on=keys, how="left").withColumn(
            "forecast_value", F.coalesce("forecast_value_adjust", "forecast_value"))
        shops = franchise_master(self.t.tier_caps).select("franchise_code", "dc_code", "rdc_code")
        j = (j.join(self.master.select("article_code", "cat_mch3_code", "brand"), on="article_code", how="left")
             .join(shops, on="franchise_code", how="left"))
        return j.select("article_code", "franchise_code", "dc_code", "rdc_code", "cat_mch3_code", "brand",
                        "forecast_week", D.week_sync("forecast_week", "forecast_month").alias("forecast_week_sync"),
                        "forecast_month", "forecast_value")


def category_forecast_query(spark: SparkSession, base: str) -> DataFrame:
    return ForecastInputs(spark, base).category()


def forecast_model_backtest(spark: SparkSession, base: str) -> DataFrame:
    return model_backtest(ForecastInputs(spark, base).series())


def article_forecast_allocation(spark: SparkSession, base: str) -> DataFrame:
    return ForecastInputs(spark, base).article()


def forecast_adjustment_spread(spark: SparkSession, base: str) -> DataFrame:
    return ForecastInputs(spark, base).adjusted()


def report_forecast_week_month(spark: SparkSession, base: str) -> DataFrame:
    return ForecastInputs(spark, base).published()


def report_forecast_weekly(spark: SparkSession, base: str) -> DataFrame:
    p = ForecastInputs(spark, base).published()
    return p.groupBy("article_code", "franchise_code", "forecast_week").agg(
        F.max("dc_code").alias("dc_code"), F.max("rdc_code").alias("rdc_code"),
        F.sum("forecast_value").alias("forecast_value")).select(
        "article_code", "franchise_code", "dc_code", "rdc_code", "forecast_week", "forecast_value")


def report_forecast_monthly(spark: SparkSession, base: str) -> DataFrame:
    p = ForecastInputs(spark, base).published()
    return p.groupBy("article_code", "franchise_code", "forecast_month").agg(
        F.max("dc_code").alias("dc_code"), F.max("rdc_code").alias("rdc_code"),
        F.sum("forecast_value").alias("forecast_value")).select(
        "article_code", "franchise_code", "dc_code", "rdc_code", "forecast_month", "forecast_value")


def forecast_every_week(spark: SparkSession, base: str) -> DataFrame:
    """Forecast of all article-shop pairs sold lately, with a row for each week of the horizon."""
    inputs = ForecastInputs(spark, base)
    return every_week(inputs.published(), article_shop_mapping(inputs.daily(), inputs.article_master()))
