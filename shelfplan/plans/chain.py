"""Job runs: one table over several run dates, and the nightly chain of all jobs.

A run log row records what each step wrote. The loop here is over run
dates or job names (orchestration), never over data rows: every step is a
Spark job, and each step's result is materialised once so the next step
reads it instead of recomputing the lineage.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfplan.functions import dates as D
from shelfplan.operators.merge import Guard, and_guards, changed_guard, recency_guard, tolerance_guard, upsert
from shelfplan.operators.persist import materialize
from shelfplan.plans import admin, forecast, ingest, masters, overrides, replenish, reports, sales, sales_history, targets
from shelfplan.plans.masters import article_master
from shelfplan.plans.sales import daily_sales
from shelfplan.sources import snapshots
from shelfplan.sources.tables import Tables

LOG_SCHEMA = ("step string, run_date date, slice_start date, slice_end date, rows_written bigint, "
              "watermark date, status string, seconds double")

DAILY_KEYS = ["article_code", "franchise_code", "data_date"]


def run_daily_sales_for_dates(spark: SparkSession, base: str, run_dates: Sequence[str | dt.date],
                              first_watermark: str | dt.date = "2022-01-01", recheck_days: int = 0,
                              sla_days: int = 0, max_runs: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Run the daily sales job for each run date in order; returns (table, run log).

    Each run recomputes the slice from the current watermark (minus the
    recheck days) to the run date (minus the SLA), upserts it with the
    tolerance guard and advances the watermark to the newest day written.
    ``max_runs`` is the quota of runs allowed in one call.
    """
    t = Tables(spark, base)
    master = materialize(article_master(t.article_extract))
    table = None
    watermark = D.to_date(first_watermark)
    log = []
    for i, rd in enumerate(run_dates):
        run = D.to_date(rd)
        if max_runs is not None and i >= max_runs:
            log.append(("daily_sales_article", run, None, None, 0, watermark, "skipped_quota", 0.0))
            continue
        start = time.time()
        lo, hi = watermark - dt.timedelta(days=recheck_days), run - dt.timedelta(days=sla_days)
        part = daily_sales(t.sales_extract, master, data_date=watermark, run_date=run,
                           recheck_days=recheck_days, sla_days=sla_days).select(
            *DAILY_KEYS, "actual_sales_qty", "actual_sales_value")
        if table is None:
            table = materialize(part)
            changed = table
        else:
            res = upsert(table, part, DAILY_KEYS,
                         guard=tolerance_guard(["actual_sales_qty", "actual_sales_value"]))
            changed = materialize(res.changed)
            table = materialize(res.table)
        stats = changed.agg(F.count(F.lit(1)).alias("n"), F.max("data_date").alias("w")).collect()[0]
        if stats["w"] is not None and stats["w"] > watermark:
            watermark = stats["w"]
        log.append(("daily_sales_article", run, lo, hi, int(stats["n"]), watermark, "success",
                    round(time.time() - start, 3)))
    return table, spark.createDataFrame(log, LOG_SCHEMA)


def run_job_for_dates(spark: SparkSession, base: str) -> DataFrame:
    """Monthly runs of the daily sales table over the first half of 2024, as a run log."""
    dates = [dt.date(2024, m, 1) for m in range(1, 8)]
    _, log = run_daily_sales_for_dates(spark, base, dates)
    return log


class PlanningRun:
    """One nightly run over a table folder: shared inputs are computed once for all steps."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base
        self.replenish = replenish.ReplenishInputs(spark, base, store_matches=True)
        self.forecast = self.replenish.forecast()
        self.targets = targets.TargetInputs(spark, base)
        self.targets.__dict__.setdefault("_memo", {}).update({
            ("article_master", ()): self.replenish.article_master(), ("daily", ()): self.replenish.daily()})
        self.t = self.replenish.t
        # Rows that this run inserted into or changed in the stored tables, by table.
        self.changed: dict[str, DataFrame] = {}

    @property
    def master(self) -> DataFrame:
        return self.replenish.article_master()


    def months_to_report(self) -> list[dt.date] | None:
        """Months whose sales report this run alters; None if it did not merge all that the report is made of.

        These are the months of changed sales, and those in which articles or shops with changed master rows sold.
        """
        if not {"daily_sales", "article_master", "franchise_master"} <= self.changed.keys():
            return None
        daily = self.replenish.daily()
        months = self.changed["daily_sales"].select(D.month_start("data_date").alias("start_of_month"))
        for table, key in (("article_master", "article_code"), ("franchise_master", "franchise_code")):
            months = months.union(daily.join(self.changed[table].select(key), key, "left_semi").select("start_of_month"))
        return [r[0] for r in months.distinct().collect()]

    def classes(self, tier: str) -> DataFrame:
        classes = replenish.with_overrides(self.replenish.classes(tier), self.t.manual_overrides, tier, "class")
        return replenish.abc_output(classes, tier, "manual_class")

    def min_max(self, tier: str) -> DataFrame:
        return replenish.with_overrides(self.replenish.min_max(tier), self.t.manual_overrides, tier, "min_max")

    def planned(self, tier: str) -> DataFrame:
        return overrides.planned_values(self.replenish.min_max(tier), self.t.manual_overrides, tier)

    def statistics(self) -> DataFrame:
        """Rolling sales statistics of the month that the classes are computed for."""
        month = replenish.class_month()
        return sales_history.rolling_statistics(self.replenish.daily(), self.replenish.matches(),
                                                masters.best_vendor(self.t.vendor_extract, self.master), month, month)

    def valued_sales(self) -> DataFrame:
        replacements = ingest.replacement_settings(ingest.accepted_payloads(self.t.payloads), self.master)
        return sales_history.valued_daily_sales(self.replenish.daily(), masters.article_prices(self.t.price_extract, self.master),
                                                masters.best_vendor(self.t.vendor_extract, self.master), replacements)


# Steps of the nightly refresh in dependency order: name and builder over the shared run inputs.
NIGHTLY_STEPS: list[tuple[str, Callable[[PlanningRun], DataFrame]]] = [
    ("article_master", lambda r: r.master),
    ("article_price", lambda r: masters.article_prices(r.t.price_extract, r.master)),
    ("article_vendor", lambda r: masters.best_vendor(r.t.vendor_extract, r.master)),
    ("article_vendor_master", lambda r: masters.article_vendor_master(r.t.vendor_extract)),
    ("franchise_master", lambda r: r.replenish.shops),
    ("date_master", lambda r: masters.date_master(r.spark, r.t.sales_extract)),
    ("grouping_rules", lambda r: masters.grouping_rules(r.t.grouping_extract)),
    ("daily_sales", lambda r: r.replenish.daily()),
    ("daily_sales_valued", lambda r: r.valued_sales()),
    ("sales_without_master", lambda r: sales.sales_without_master(r.t.sales_extract, r.master)),
    ("monthly_sales_category", lambda r: r.forecast.monthly()),
    ("sales_orders", lambda r: r.replenish.orders()),
    ("orders_without_master", lambda r: sales.sales_orders_without_master(r.t.order_extract, r.master)),
    ("billing_to_orders", lambda r: r.replenish.matches()),
    ("article_shop_mapping", lambda r: sales.article_shop_mapping(r.replenish.daily(), r.master)),
    ("category_target", lambda r: r.targets.category()),
    ("shop_target", lambda r: r.targets.shop()),
    ("category_shop_target", lambda r: r.targets.category_shop()),
    ("article_target", lambda r: r.targets.article_from_category_shop()),
    ("category_forecast", lambda r: r.forecast.category()),
    ("article_forecast", lambda r: r.forecast.article()),
    ("rolling_statistics", lambda r: r.statistics()),
    ("abc_class_fc", lambda r: r.classes("fc")),
    ("abc_class_rdc", lambda r: r.classes("rdc")),
    ("abc_class_dc", lambda r: r.classes("dc")),
    ("min_max_fc", lambda r: r.min_max("fc")),
    ("min_max_rdc", lambda r: r.min_max("rdc")),
    ("min_max_dc", lambda r: r.min_max("dc")),
    ("planning_report_fc", lambda r: r.planned("fc")),
    ("planning_report_rdc", lambda r: r.planned("rdc")),
    ("planning_report_dc", lambda r: r.planned("dc")),
    ("manual_overrides", lambda r: replenish.versioned_overrides(r.t.manual_overrides)),
    ("report_sales", lambda r: reports.sales_week_month(r.replenish.daily(), r.master, r.replenish.shops)),
    ("payload_check", lambda r: ingest.validate_payloads(r.t.payloads)),
    ("watermarks", lambda r: admin.watermarks(r.t)),
]


SALES_CHANGED = tolerance_guard(["actual_sales_qty", "actual_sales_value"])


@dataclass(frozen=True)
class Merged:
    """A stored table that keeps the rows a run does not touch.

    ``guard`` says when a stored row is updated (None: when any column differs), and ``month`` names the
    key column whose months are the parts of the table.
    """

    keys: list[str]
    guard: Guard | None = None
    month: str | None = None


MERGED_TABLES: dict[str, Merged] = {
    "article_master": Merged(["article_code"], recency_guard()),
    "article_price": Merged(["article_code"]),
    "article_vendor": Merged(["article_code"]),
    "article_vendor_master": Merged(["vendor_code", "article_code"]),
    "franchise_master": Merged(["franchise_code", "franchise_priority"]),
    "date_master": Merged(["data_date"], lambda stored, new: F.lit(False)),
    "grouping_rules": Merged(["table_map_key"], and_guards(recency_guard(), changed_guard(["cat_group_id"]))),
    "daily_sales": Merged(DAILY_KEYS, SALES_CHANGED, "data_date"),
    "daily_sales_valued": Merged(DAILY_KEYS, None, "data_date"),
    "sales_without_master": Merged(DAILY_KEYS, SALES_CHANGED, "data_date"),
    "monthly_sales_category": Merged(["cat_mch3_code", "start_of_month"], SALES_CHANGED),
    "sales_orders": Merged(sales.MATCH_KEYS, None, "data_date"),
    "orders_without_master": Merged(sales.MATCH_KEYS, None, "data_date"),
    "article_shop_mapping": Merged(["article_code", "franchise_code"]),
    "category_target": Merged(["cat_mch3_code", "start_of_month"], recency_guard(strict=True)),
    "shop_target": Merged(["franchise_code", "start_of_month"], recency_guard(strict=True)),
    "category_shop_target": Merged(["cat_mch3_code", "franchise_code", "start_of_month"]),
    "category_forecast": Merged(["cat_mch3_code", "forecast_month"]),
    **{f"{kind}_{tier}": Merged(["article_code", *keys, "start_of_month"], None, "start_of_month")
       for kind in ("abc_class", "min_max")
       for tier, keys in (("fc", ["franchise_code"]), ("rdc", ["dc_code", "rdc_code"]), ("dc", ["dc_code"]))},
    **{f"planning_report_{tier}": Merged(["article_code", *keys]) for tier, keys in replenish.TIER_KEYS.items()},
}

# Tables whose months are replaced as a whole by those of a run; earlier months stay.
MONTHLY_TABLES = {"article_target": "start_of_month", "article_forecast": "forecast_month", "rolling_statistics": "start_of_month",
                  "report_sales": "start_of_month"}


def store_result(run: PlanningRun, name: str, df: DataFrame, store: str) -> int:
    """Store the result of a step; returns how many rows this inserted or changed, or replaced."""
    if name == "billing_to_orders":
        return sales.settle_orders(run.replenish.orders(), df, store).count()
    if name.startswith("planning_report_"):
        df = overrides.planning_report(snapshots.read(run.spark, store, name), df, name.removeprefix("planning_report_"))
    if name in MERGED_TABLES:
        merged = MERGED_TABLES[name]
        part = snapshots.month_part(merged.month) if merged.month else None
        written, changed = snapshots.merge(df, store, name, merged.keys, merged.guard, part)
        if written:
            snapshots.publish(run.spark, store, written)
        run.changed[name] = changed
        return changed.count()
    if name == "report_sales" and name in snapshots.snapshot(run.spark, store).parts:
        months = run.months_to_report()
        if months == []:
            return 0
        df = df if months is None else df.filter(F.col("start_of_month").isin(months))
    month = MONTHLY_TABLES.get(name)
    written = snapshots.write(df, store, name, snapshots.month_part(month) if month else None,
                              replaced=snapshots.OWN_PARTS if month else None)
    snapshots.publish(run.spark, store, written)
    return written.rows.count()


def run_chain(spark: SparkSession, base: str, steps=NIGHTLY_STEPS, out_dir: str | None = None) -> DataFrame:
    """Run the steps in order and stop at the first failure; one log row per step run.

    With ``out_dir`` each step's result is stored as the table of that name in this folder
    (``sources.snapshots``): merged by key, month by month or as a whole, and the log counts the
    rows that this inserted, changed or replaced. Readers keep seeing the table as it was until the
    change is complete. Otherwise each result is only computed and counted.
    """
    run = PlanningRun(spark, base)
    log = []
    for name, build in steps:
        start = time.time()
        try:
            df = build(run)
            n = store_result(run, name, df, out_dir) if out_dir else df.count()
            log.append((name, None, None, None, n, None, "success", round(time.time() - start, 3)))
        except Exception as exc:
            log.append((name, None, None, None, 0, None, f"failed: {type(exc).__name__}", round(time.time() - start, 3)))
            break
    return spark.createDataFrame(log, LOG_SCHEMA)


def nightly_refresh_chain(spark: SparkSession, base: str) -> DataFrame:
    """The whole nightly chain over the folder's inputs, as a run log."""
    return run_chain(spark, base)
