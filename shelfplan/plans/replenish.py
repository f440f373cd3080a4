"""Replenishment jobs: ABC classes, safety stock and min/max, order quantities, overrides.

One parametrised function serves the three tiers: shop (``fc``), regional
hub (``rdc``) and central tier (``dc``). Sales are aggregated to the tier
grain before any window runs, and each window is partitioned by (tier code,
article group), the natural ABC curve.
"""

from __future__ import annotations

import datetime as dt
import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfplan.functions import clean as C
from shelfplan.functions import dates as D
from shelfplan.plans.forecast import ForecastInputs
from shelfplan.plans.ingest import accepted_payloads, months_of_supply, service_levels
from shelfplan.operators.persist import materialize, memoized
from shelfplan.plans.masters import article_master, franchise_master, planning_master
from shelfplan.plans.sales import RUN_DATE, daily_sales, match_billing_to_orders, order_counts, sales_orders_article
from shelfplan.sources.tables import Tables

TIER_KEYS = {
    "fc": ["dc_code", "rdc_code", "franchise_code"],
    "rdc": ["dc_code", "rdc_code"],
    "dc": ["dc_code"],
}
# Partition of the ABC curve per tier (the tier's own code).
TIER_CODE = {"fc": ["franchise_code"], "rdc": ["rdc_code"], "dc": ["dc_code"]}
CLASS_A, CLASS_B = 0.5, 0.8
DEFAULT_LEAD_TIME = 5
ITEM_FLAG = "standard"
ITEM_STATUSES = ["ready", "out of stock"]


def class_month(run_date=RUN_DATE, sla_months: int = 1) -> dt.date:
    return D.add_months(D.first_of_month(D.to_date(run_date)), -sla_months)


def eligible_articles(master: DataFrame, min_price: float = 0.01) -> DataFrame:
    """Articles with real prices and a standard, sellable status, with their ABC group."""
    return master.filter(
        (F.col("sales_price") > min_price) & (F.col("purchase_price") > min_price)
        & (F.lower("bss_item_flag") == ITEM_FLAG) & F.lower("bss_item_status").isin(*ITEM_STATUSES)
    ).select("article_code", "purchase_price", F.coalesce("cat_group_id", "cat_mch3_code").alias("group_key"),
             F.col("lead_time").alias("article_lead_time"))


WINDOW_MONTHS = 3


def window_sales(daily: DataFrame, counts: DataFrame, month: dt.date, months: int = WINDOW_MONTHS) -> DataFrame:
    """Per article-shop sums over the rolling window of ``months`` months ending with ``month``."""
    first = D.add_months(month, -(months - 1))
    last_day = D.add_months(month, 1) - dt.timedelta(days=1)
    d = daily.filter(F.col("data_date").between(F.lit(first), F.lit(last_day)))
    d = d.join(counts, on=["article_code", "franchise_code", "data_date"], how="left")
    return d.groupBy("article_code", "franchise_code").agg(
        F.sum("actual_sales_value").alias("value"), F.sum("actual_sales_qty").alias("qty"),
        F.sum(F.col("actual_sales_qty").cast("double") * F.col("actual_sales_qty").cast("double")).alias("qty2"),
        F.coalesce(F.sum("actual_sales_order_count"), F.lit(0)).cast("bigint").alias("orders"))


MEASURES = {"value": "class_by_value", "qty": "class_by_qty", "orders": "class_by_order"}
# Amounts of one bucket differ by about one percent at most.
BUCKETS_PER_DOUBLING = 64


def class_borders(pairs: DataFrame, part: list[str], a: float, b: float) -> DataFrame:
    """Where the classes of each group end: rows (part, borders), with a border for each measure.

    ``borders`` maps a measure to (least, a, b): its smallest amount above 0, and for either threshold the greatest
    amount (with its first article) at which the cumulative share exceeds it. Equal amounts are summed up first, then
    the amounts of a bucket. Running sums over the buckets tell in which bucket a threshold is crossed, and only
    the amounts in there are put in order, so no task needs the rows of a whole group.
    """
    group = ["part", "measure"]
    amounts = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("decimal(38,8)").alias("amount")) for m in MEASURES])
    levels = (pairs.select(F.struct(*part).alias("part"), "article_code", F.inline(amounts))
              .groupBy(*group, "amount").agg(F.sum("amount").alias("own"), F.min("article_code").alias("first"))
              .withColumn("bucket", F.coalesce(F.floor(F.log2(F.col("amount").cast("double")) * BUCKETS_PER_DOUBLING), F.lit(-1_000_000))))
    totals = levels.groupBy(*group).agg(
        F.sum("own").alias("total"), F.min(F.when(F.col("amount") > 0, F.col("amount"))).alias("least"),
        F.min(F.when(F.col("amount") == 0, F.col("first"))).alias("first_without"))

    def share(amount, without_any=1.0):
        return F.when(F.col("total") != 0, F.col(amount).cast("double") / F.col("total").cast("double")).otherwise(F.lit(without_any))

    order = Window.partitionBy(*group).orderBy(F.col("bucket").desc())
    buckets = levels.groupBy(*group, "bucket").agg(F.sum("own").alias("own")).withColumn("up_to", F.sum("own").over(order))
    crossed = (buckets.join(totals, group).withColumn("before", F.col("up_to") - F.col("own"))
               .filter(C.any_of([(share("up_to") > t) & (share("before", 0.0) <= t) for t in (a, b)]))
               .select(*group, "bucket", "before", "total", "least", "first_without"))
    inside = Window.partitionBy(*group, "bucket").orderBy(F.col("amount").desc())
    # Articles without any amount come at the end of the curve and share the place of the smallest amount.
    first = F.when(F.col("amount") == F.col("least"), F.least("first", "first_without")).otherwise(F.col("first"))
    curve = (levels.join(crossed, [*group, "bucket"]).withColumn("up_to", F.col("before") + F.sum("own").over(inside))
             .select(*group, "least", share("up_to").alias("share"), F.struct("amount", first.alias("first")).alias("level")))
    borders = curve.groupBy(*group).agg(F.struct(
        F.min("least").alias("least"), *[F.max(F.when(F.col("share") > t, F.col("level"))).alias(n) for n, t in (("a", a), ("b", b))]).alias("border"))
    return borders.groupBy("part").agg(F.map_from_entries(F.collect_list(F.struct("measure", "border"))).alias("borders"))


def abc_classes(pairs: DataFrame, tier: str, a: float = CLASS_A, b: float = CLASS_B) -> DataFrame:
    """Class A/B/C per row of ``pairs`` for the three measures value, qty, orders.

    In the order of falling amounts, then article codes, a row's class follows from the cumulative share before it.
    """
    part = [*TIER_CODE[tier], "group_key"]
    borders = class_borders(pairs, part, a, b)
    out = pairs.withColumn("part", F.struct(*part)).join(borders, "part", "left")
    for measure, name in MEASURES.items():
        border, amount = F.col("borders")[measure], F.col(measure).cast("decimal(38,8)")
        amount = F.when(amount == 0, F.coalesce(border.least, amount)).otherwise(amount)

        def within(cut):
            return cut.isNull() | (amount > cut.amount) | ((amount == cut.amount) & (F.col("article_code") == cut["first"]))

        out = out.withColumn(name, F.when(within(border.a), "A").when(within(border.b), "B").otherwise("C"))
    return out.drop("part", "borders")


def tier_pairs(win: DataFrame, master: DataFrame, shops: DataFrame, tier: str) -> DataFrame:
    """Window sums rolled up to the tier grain and filtered to eligible articles."""
    art = eligible_articles(master)
    j = win.join(art, on="article_code", how="inner")
    j = j.withColumn("pv", F.col("qty").cast("double") * F.col("purchase_price").cast("double"))
    if tier == "fc":
        h = shops.select("franchise_code", "dc_code", "rdc_code")
        g = j.join(h, on="franchise_code", how="left")
        g = g.withColumn("n_units", F.lit(1).cast("bigint"))
    else:
        h = shops.select("franchise_code", "dc_code", "rdc_code")
        jj = j.join(h, on="franchise_code", how="inner")
        keys = TIER_KEYS[tier]
        unit = F.countDistinct("franchise_code") if tier == "rdc" else F.countDistinct("rdc_code", "franchise_code")
        g = jj.groupBy("article_code", *keys, "group_key", "purchase_price", "article_lead_time").agg(
            F.sum("value").alias("value"), F.sum("qty").alias("qty"), F.sum("qty2").alias("qty2"),
            F.sum("orders").alias("orders"), F.sum("pv").alias("pv"), unit.alias("n_units"))
    return g.filter(F.col("pv") > 0)


def abc_tier(window: DataFrame, master: DataFrame, shops: DataFrame, tier: str, month: dt.date,
             a: float = CLASS_A, b: float = CLASS_B) -> DataFrame:
    """Classes of a tier from the sums of ``window_sales`` over the window that ends with ``month``."""
    pairs = materialize(tier_pairs(window, master, shops, tier))
    return abc_classes(pairs, tier, a, b).withColumn("start_of_month", F.lit(month))


def abc_output(classes: DataFrame, tier: str, *more: str) -> DataFrame:
    """Class table of a tier, with the columns ``more`` at the end."""
    qty = "decimal(38,8)"
    base = [F.col("article_code")]
    if tier == "fc":
        base += [F.col("franchise_code")]
        extra = [F.col("orders").cast("bigint").alias("actual_sales_order_count")]
    elif tier == "rdc":
        base += [F.col("dc_code"), F.col("rdc_code")]
        extra = [F.col("n_units").alias("distinct_shops")]
    else:
        base += [F.col("dc_code")]
        extra = [F.col("n_units").alias("distinct_pairs")]
    return classes.select(*base, "start_of_month", F.col("value").cast(qty).alias("actual_sales_value"),
                          F.col("qty").cast(qty).alias("actual_sales_qty"), *extra,
                          "class_by_value", "class_by_qty", "class_by_order", *more)


def min_max(classes: DataFrame, shops: DataFrame, levels: DataFrame, mos: DataFrame | None, tier: str,
            month: dt.date, months: int = 3) -> DataFrame:
    """Safety stock, min and max quantity per tier row from its rolling statistics."""
    first = D.add_months(month, -(months - 1))
    days = (D.add_months(month, 1) - first).days
    n = F.lit(float(days))
    if tier != "fc":
        n = n * F.col("n_units").cast("double")
    s, s2 = F.col("qty").cast("double"), F.col("qty2").cast("double")
    sd = F.sqrt(F.greatest((s2 - s * s / n) / (n - 1), F.lit(0.0)))
    avg_day = s / n
    avg_month = s / F.lit(float(months))
    code = TIER_CODE[tier]
    cap_col = {"fc": "inventory_cap_value_fc", "rdc": "inventory_cap_value_rdc", "dc": "inventory_cap_value_dc"}[tier]
    lt_col = {"fc": "lead_time_fc", "rdc": "lead_time_rdc", "dc": "lead_time_dc"}[tier]
    tier_info = shops.groupBy(*code).agg(F.max(cap_col).alias("cap"), F.max(lt_col).alias("tier_lt"))
    j = classes.join(F.broadcast(tier_info), on=code, how="left")
    j = j.join(F.broadcast(levels.select(F.col("product_class").alias("class_by_order"), "z")),
               on="class_by_order", how="left")
    lead = (F.when(F.col("article_lead_time") > 0, F.col("article_lead_time"))
            .when(F.col("tier_lt").isNotNull(), F.col("tier_lt")).otherwise(F.lit(DEFAULT_LEAD_TIME))).cast("double")
    pv_tot = classes.groupBy(*code).agg(F.sum("pv").alias("_pvt"))
    j = j.join(pv_tot, on=code, how="left")
    j = j.withColumn("_sd", sd).withColumn("_avg_day", avg_day).withColumn("_avg_month", avg_month).withColumn(
        "_lead", lead)
    z_sd = F.col("z") * F.col("_sd") * F.sqrt("_lead")
    safety = F.ceil(z_sd)
    mn = F.ceil(z_sd + F.col("_lead") * F.col("_avg_day"))
    max0 = F.coalesce(F.ceil(F.try_divide(F.try_divide(F.col("cap").cast("double") * F.col("pv"), F.col("_pvt")),
                                          F.try_divide(F.col("pv"), F.col("_avg_month")))), F.lit(0))
    j = j.withColumn("safety_stock", safety.cast("bigint")).withColumn("min_qty", mn.cast("bigint")).withColumn(
        "_max0", max0.cast("double"))
    if mos is not None and tier == "fc":
        j = j.join(F.broadcast(mos.select("franchise_code", F.col("product_class").alias("class_by_order"), "mos")),
                   on=["franchise_code", "class_by_order"], how="left")
        j = j.withColumn("_maxc", F.coalesce(F.ceil("mos").cast("double"), F.col("_max0")))
    else:
        j = j.withColumn("_maxc", F.col("_max0"))

    def adjust(m):
        mn_, sf = F.col("min_qty").cast("double"), F.col("safety_stock").cast("double")
        return (F.when(m <= mn_, F.ceil(mn_ + (mn_ - sf + 0.5) / 2))
                .when(m <= mn_ + (mn_ - sf) / 2, F.ceil(m + (mn_ - sf + 0.5) / 2))
                .otherwise(F.ceil(m))).cast("bigint")
    return (j.withColumn("max_qty", adjust(F.col("_max0"))).withColumn("max_qty_custom", adjust(F.col("_maxc")))
             .withColumn("product_class", F.col("class_by_order"))
             .withColumn("avg_month_value", F.col("value").cast("double") / F.lit(float(months))))


STOCK_KEYS = {"fc": ["franchise_code", "article_code"], "rdc": ["dc_code", "rdc_code", "article_code"],
              "dc": ["dc_code", "article_code"]}


def stock_levels(stock: DataFrame, tier: str = "fc") -> DataFrame:
    """On-hand plus in-transit quantity per tier row at the newest snapshot of each kind.

    Identical snapshot rows count once; the newest snapshot is taken per row
    key and kind, so a shop whose latest load is older still has its stock.
    """
    keys = STOCK_KEYS[tier]
    s = stock.filter(F.lower(F.trim("tier")) == tier).select(
        "kind", *[F.trim(k).alias(k) for k in keys], "quantity", "data_date").distinct()
    newest = s.groupBy(*keys, "kind").agg(F.max("data_date").alias("_newest"))
    s = s.join(newest, on=[*keys, "kind"], how="inner").filter(F.col("data_date") == F.col("_newest"))
    return s.groupBy(*keys).agg(F.sum(F.coalesce("quantity", F.lit(0))).cast("decimal(38,6)").alias("stock_qty"))



def order_quantities(mm: DataFrame, stock: DataFrame, forecast: DataFrame, shops: DataFrame,
                     run_date=RUN_DATE, tier: str = "fc") -> DataFrame:
    """Recommended order per tier row from stock, min, max, safety stock and the horizon forecast."""
    run = D.to_date(run_date)
    code = TIER_CODE[tier]
    cap_col = {"fc": "inventory_cap_value_fc", "rdc": "inventory_cap_value_rdc", "dc": "inventory_cap_value_dc"}[tier]
    per_class = mm.groupBy(*code, "product_class").agg(F.sum("avg_month_value").alias("_Sc"))
    per_code = per_class.groupBy(*code).agg(F.sum("_Sc").alias("_S"), F.count(F.lit(1)).alias("_ncls"))
    m = mm.join(per_class, on=[*code, "product_class"], how="left").join(per_code, on=code, how="left")
    months = F.try_divide(F.col("cap").cast("double"), F.col("_S")) * F.try_divide(F.col("_Sc"), F.col("_S")) * F.col("_ncls")
    whole = F.floor(months).cast("int")
    frac_days = F.floor((months - F.floor(months)) * 30).cast("int")
    m = m.withColumn("_horizon", F.date_add(F.add_months(F.lit(run), whole), frac_days))
    keys = [*TIER_KEYS[tier], "article_code"]
    j = m.join(stock, on=STOCK_KEYS[tier], how="left")
    if tier == "fc":
        f = forecast.select("article_code", "franchise_code", "forecast_week", "forecast_qty")
        fj = j.select(*keys, "_horizon").join(f, on=["article_code", "franchise_code"], how="inner").filter(
            (F.col("forecast_week") >= F.lit(D.monday_of(run))) & (F.col("forecast_week") <= D.week_start("_horizon")))
        fsum = fj.groupBy(*keys).agg(F.sum("forecast_qty").alias("_fq"))
    else:
        f = forecast.join(shops.select("franchise_code", *TIER_KEYS[tier]), on="franchise_code", how="inner")
        fj = j.select(*keys, "_horizon").join(f.select(*keys, "forecast_week", "forecast_qty"), on=keys, how="inner").filter(
            (F.col("forecast_week") >= F.lit(D.monday_of(run))) & (F.col("forecast_week") <= D.week_start("_horizon")))
        fsum = fj.groupBy(*keys).agg(F.sum("forecast_qty").alias("_fq"))
    j = j.join(fsum, on=keys, how="left")
    stock_q = F.coalesce(F.col("stock_qty"), F.lit(0).cast("decimal(38,6)")).cast("double")
    fq = F.col("_fq").cast("double")
    mn, mx, sf = F.col("min_qty").cast("double"), F.col("max_qty").cast("double"), F.col("safety_stock").cast("double")
    order = (F.when((stock_q <= mn) & (mn + fq + sf > mx), mx - stock_q)
             .when((stock_q <= mn) & (mn + fq + sf <= mx), fq + sf + mn - stock_q)
             .otherwise(F.lit(0.0)))
    return j.select(*keys, F.lit(run).alias("data_date"), stock_q.cast("decimal(38,6)").alias("stock_qty"),
                    fq.cast("decimal(38,6)").alias("forecast_qty"), order.cast("decimal(38,6)").alias("order_qty"))


def current_vs_previous(stored: DataFrame, new: DataFrame, keys: list[str], values: list[str],
                        month_col: str = "start_of_month", default_new_month: dt.date | None = None) -> DataFrame:
    """Merge a month's new values into the published current/previous report.

    Stored rows carry ``current_<v>``, ``previous_<v>`` and the month; by the
    stored month pm and new month nm: pm < nm, or pm = nm with a change,
    moves stored to previous and new to current; pm = nm unchanged keeps
    stored current with no previous; pm > nm keeps stored current and puts
    the new values in previous. Null counts as '' / 0 when comparing values, and
    a null key part (a shop outside the hierarchy) matches a null.
    """
    s = stored.select(*keys, F.col(month_col).alias("_pm"), *[F.col(f"current_{v}").alias(f"_s_{v}") for v in values],
                      F.lit(True).alias("_in_s"))
    n = new.select(*[F.col(k).alias(f"_k_{k}") for k in keys], F.col(month_col).alias("_nm"), *[F.col(v).alias(f"_n_{v}") for v in values],
                   F.lit(True).alias("_in_n"))
    j = s.join(n, on=C.all_of([F.col(k).eqNullSafe(F.col(f"_k_{k}")) for k in keys]), how="full_outer")
    pm = F.coalesce(F.col("_pm"), F.lit(dt.date(1990, 1, 1)))
    nm = F.coalesce(F.col("_nm"), F.lit(default_new_month) if default_new_month else F.col("_pm"))
    changed = C.any_of([C.differs_blank_equal(F.col(f"_s_{v}"), F.col(f"_n_{v}")) for v in values])
    fresh = (pm < nm) | ((pm == nm) & changed)
    same = (pm == nm) & ~changed
    out = [F.coalesce(k, f"_k_{k}").alias(k) for k in keys]
    for v in values:
        out.append(F.when(fresh, F.col(f"_n_{v}")).otherwise(F.col(f"_s_{v}")).alias(f"current_{v}"))
        out.append(F.when(fresh, F.col(f"_s_{v}")).when(same, F.lit(None)).otherwise(F.col(f"_n_{v}")).alias(f"previous_{v}"))
    out.append(F.greatest(pm, nm).alias(month_col))
    return j.select(*out)


# --------------------------------------------------------------------------- manual overrides

def _tier_key_cols() -> list[F.Column]:
    t = F.lower(F.trim("tier"))
    return [
        t.alias("tier"), F.trim("article_code").alias("article_code"), F.trim("dc_code").alias("dc_code"),
        F.when(t.isin("fc", "rdc"), F.trim("rdc_code")).alias("rdc_code"),
        F.when(t == "fc", F.trim("franchise_code")).alias("franchise_code"),
    ]


OVERRIDE_KEYS = ["tier", "article_code", "dc_code", "rdc_code", "franchise_code", "start_of_month"]


def pending_overrides(overrides: DataFrame, kind: str) -> DataFrame:
    """Newest pending override per tier key and month, with the version it receives."""
    o = overrides.filter(F.col("kind") == kind).select(
        *_tier_key_cols(), "start_of_month", "adjust_version", "update_date", "manual_class", "manual_min", "manual_max")
    pend = o.filter(F.col("adjust_version") == -1)
    newest = pend.groupBy(*OVERRIDE_KEYS).agg(F.max_by(
        F.struct("manual_class", "manual_min", "manual_max"), F.struct("update_date", "manual_class", "manual_min",
                                                                        "manual_max")).alias("r"))
    top = o.filter(F.col("adjust_version") >= 0).groupBy(*OVERRIDE_KEYS).agg(F.max("adjust_version").alias("_top"))
    j = newest.alias("n").join(top.alias("t"), on=[F.col(f"n.{k}").eqNullSafe(F.col(f"t.{k}")) for k in OVERRIDE_KEYS],
                               how="left").select("n.*", "t._top")
    return j.withColumn("adjust_version", (F.coalesce("_top", F.lit(0)) + 1).cast("smallint")).drop("_top")


def _manual_values(kind: str) -> list[F.Column]:
    """Planner values of an override row ``r``: a valid class, or the limits above 0, rounded up."""
    if kind == "class":
        cls = F.upper(F.trim("r.manual_class"))
        return [F.when(cls.isin("A", "B", "C"), cls).alias("manual_class")]
    return [F.when(F.col(f"r.{c}") > 0, F.ceil(f"r.{c}")).cast("decimal(20,0)").alias(c) for c in ("manual_min", "manual_max")]


def manual_class(overrides: DataFrame) -> DataFrame:
    return pending_overrides(overrides, "class").select(*OVERRIDE_KEYS, *_manual_values("class"), "adjust_version")


def manual_min_max(overrides: DataFrame) -> DataFrame:
    return pending_overrides(overrides, "min_max").select(*OVERRIDE_KEYS, *_manual_values("min_max"), "adjust_version")


def with_overrides(table: DataFrame, overrides: DataFrame, tier: str, kind: str) -> DataFrame:
    """``table`` with the planner's class or limits of the same tier key and month, null where there are none.

    A pending override counts before applied ones and a later version before an earlier one, so
    a value that was set once is still there when the table is computed again.
    """
    keys = [*TIER_KEYS[tier], "article_code", "start_of_month"]
    values = ["manual_class", "manual_min", "manual_max"]
    newest = (overrides.filter(F.col("kind") == kind)
              .select(*_tier_key_cols(), "start_of_month", "adjust_version", "update_date", *values)
              .filter(F.col("tier") == tier).groupBy(*[F.col(k).alias(f"_k_{k}") for k in keys])
              .agg(F.max_by(F.struct(*values), F.struct(F.col("adjust_version") == -1, "adjust_version", "update_date", *values)).alias("r")))
    manual = newest.select(*[f"_k_{k}" for k in keys], *_manual_values(kind))
    same = C.all_of([F.col(k).eqNullSafe(F.col(f"_k_{k}")) for k in keys])
    return table.join(manual, same, "left").drop(*[f"_k_{k}" for k in keys])


def versioned_overrides(overrides: DataFrame) -> DataFrame:
    """All overrides, the pending ones marked with the version that they get when they are applied."""
    keys = [*OVERRIDE_KEYS, "kind"]
    versions = reduce(DataFrame.union, [
        pending_overrides(overrides, kind).select(*[F.col(k).alias(f"_k_{k}") for k in OVERRIDE_KEYS], F.lit(kind).alias("_k_kind"),
                                                  F.col("adjust_version").alias("_version")) for kind in ("class", "min_max")])
    keyed = overrides.select("*", F.struct(*_tier_key_cols(), "start_of_month", "kind").alias("_key"))
    same = C.all_of([F.col(f"_key.{k}").eqNullSafe(F.col(f"_k_{k}")) for k in keys])
    applied = F.when(F.col("adjust_version") == -1, F.col("_version"))
    return (keyed.join(versions, same, "left").withColumn("adjust_version", F.coalesce(applied, "adjust_version"))
            .select(*overrides.columns))


# --------------------------------------------------------------------------- queries over a table folder

class ReplenishInputs:
    """Inputs of the replenishment jobs of one table folder, each computed once.

    With ``store_matches`` the orders and their billing matches are stored too, for runs in which several steps read them.
    """

    def __init__(self, spark: SparkSession, base: str, run_date=RUN_DATE, store_matches: bool = False):
        self.spark = spark
        self.store_matches = store_matches
        self.t = Tables(spark, base)
        self.run_date = run_date
        self._counted_from = self._counts = None

    @memoized
    def article_master(self):
        return article_master(self.t.article_extract)

    @property
    def master(self):
        return self.planning_master()

    @memoized
    def planning_master(self):
        return planning_master(self.t, self.article_master())

    def forecast(self) -> ForecastInputs:
        """Forecast inputs sharing this job's article master and daily sales."""
        fi = ForecastInputs(self.spark, self.t.base)
        fi.__dict__.setdefault("_memo", {})[("article_master", ())] = self.article_master()
        fi.__dict__["_memo"][("daily", ())] = self.daily()
        return fi

    @memoized(store=False)
    def orders(self):
        orders = sales_orders_article(self.t.order_extract, self.article_master())
        return materialize(orders) if self.store_matches else orders

    @memoized(store=False)
    def matches(self):
        matches = match_billing_to_orders(self.t.sales_extract, self.orders(), self.article_master())
        return materialize(matches) if self.store_matches else matches

    def counts(self, first: dt.date) -> DataFrame:
        """Orders fulfilled per article, shop and day from ``first`` on, stored for all windows that start no earlier."""
        if self._counted_from is None or first < self._counted_from:
            fulfilled = self.matches().filter((F.col("data_date") >= F.lit(first)) & (F.col("actual_sales_order_flag") == 1))
            self._counted_from, self._counts = first, materialize(order_counts(fulfilled))
        return self._counts

    @memoized
    def daily(self):
        return daily_sales(self.t.sales_extract, self.article_master())

    @property
    def shops(self):
        return self.shop_master()

    @memoized(store=False)
    def shop_master(self):
        return franchise_master(self.t.tier_caps)

    @memoized(store=False)
    def levels(self):
        return service_levels(self.spark, self.t.payloads)

    @memoized(store=False)
    def months_of_supply(self):
        return months_of_supply(accepted_payloads(self.t.payloads))

    @memoized
    def window(self, month: dt.date):
        """Sums of the window that ends with ``month``, the same for all tiers.

        Daily sales that no other step has stored are not stored for it: only the days of the window are then summed up.
        """
        stored = self.__dict__["_memo"].get(("daily", ()))
        daily = daily_sales(self.t.sales_extract, self.article_master()) if stored is None else stored
        return window_sales(daily, self.counts(D.add_months(month, 1 - WINDOW_MONTHS)), month)

    @memoized
    def classes(self, tier: str, run_date=None):
        month = class_month(run_date or self.run_date)
        return abc_tier(self.window(month), self.master, self.shops, tier, month)

    @memoized
    def min_max(self, tier: str, run_date=None):
        rd = run_date or self.run_date
        mos = self.months_of_supply() if tier == "fc" else None
        return min_max(self.classes(tier, rd), self.shops, self.levels(), mos, tier, class_month(rd))


def _mm_out(mm: DataFrame, tier: str) -> DataFrame:
    keys = {"fc": ["article_code", "franchise_code"], "rdc": ["article_code", "dc_code", "rdc_code"],
            "dc": ["article_code", "dc_code"]}[tier]
    return mm.select(*keys, "start_of_month", "product_class", "safety_stock", "min_qty", "max_qty")


def abc_class_fc(spark: SparkSession, base: str) -> DataFrame:
    return abc_output(ReplenishInputs(spark, base).classes("fc"), "fc")


def abc_class_rdc(spark: SparkSession, base: str) -> DataFrame:
    return abc_output(ReplenishInputs(spark, base).classes("rdc"), "rdc")


def abc_class_dc(spark: SparkSession, base: str) -> DataFrame:
    return abc_output(ReplenishInputs(spark, base).classes("dc"), "dc")


def min_max_fc(spark: SparkSession, base: str) -> DataFrame:
    return _mm_out(ReplenishInputs(spark, base).min_max("fc"), "fc")


def min_max_rdc(spark: SparkSession, base: str) -> DataFrame:
    return _mm_out(ReplenishInputs(spark, base).min_max("rdc"), "rdc")


def min_max_dc(spark: SparkSession, base: str) -> DataFrame:
    return _mm_out(ReplenishInputs(spark, base).min_max("dc"), "dc")


def order_quantity_fc(spark: SparkSession, base: str) -> DataFrame:
    ri = ReplenishInputs(spark, base)
    fc = ri.forecast().article()
    mm = ri.min_max("fc")
    out = order_quantities(mm, stock_levels(ri.t.stock_snapshots, "fc"), fc, ri.shops)
    return out.select("article_code", "franchise_code", "stock_qty", "forecast_qty", "order_qty")


def order_quantity_upper(spark: SparkSession, base: str) -> DataFrame:
    ri = ReplenishInputs(spark, base)
    fc = ri.forecast().article()
    parts = []
    for tier in ("rdc", "dc"):
        mm = ri.min_max(tier)
        o = order_quantities(mm, stock_levels(ri.t.stock_snapshots, tier), fc, ri.shops, tier=tier)
        if tier == "dc":
            o = o.withColumn("rdc_code", F.lit(None).cast("string"))
        parts.append(o.withColumn("tier", F.lit(tier)).select(
            "tier", "dc_code", "rdc_code", "article_code", "stock_qty", "forecast_qty", "order_qty"))
    return parts[0].unionByName(parts[1])


def _tier_report(ri: ReplenishInputs, tier: str, build, values: list[str]) -> DataFrame:
    run = D.to_date(ri.run_date)
    prev_run = D.add_months(run, -1)
    keys = {"fc": ["article_code", "dc_code", "rdc_code", "franchise_code"], "rdc": ["article_code", "dc_code", "rdc_code"],
            "dc": ["article_code", "dc_code"]}[tier]
    shops = ri.shops.select("franchise_code", "dc_code", "rdc_code")

    def with_keys(df):
        if tier == "fc":
            df = df.drop("dc_code", "rdc_code").join(shops, on="franchise_code", how="left")
        return df.select(*keys, "start_of_month", *values)
    prev = with_keys(build(tier, prev_run))
    stored = prev.select(*keys, "start_of_month", *[F.col(v).alias(f"current_{v}") for v in values])
    cur = with_keys(build(tier, run))
    rep = current_vs_previous(stored, cur, keys, values, default_new_month=class_month(run))
    return rep.withColumn("tier", F.lit(tier))


def class_report_current_previous(spark: SparkSession, base: str) -> DataFrame:
    """Current and previous default class per tier, the previous from last month's run."""
    ri = ReplenishInputs(spark, base)
    cols = ["tier", "article_code", "dc_code", "rdc_code", "franchise_code", "start_of_month",
            "current_class_by_order", "previous_class_by_order"]
    parts = []
    for tier in ("fc", "rdc", "dc"):
        r = _tier_report(ri, tier, lambda t, rd: ri.classes(t, rd), ["class_by_order"])
        for c in ("rdc_code", "franchise_code"):
            if c not in r.columns:
                r = r.withColumn(c, F.lit(None).cast("string"))
        parts.append(r.select(*cols))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def min_max_report_current_previous(spark: SparkSession, base: str) -> DataFrame:
    """Current and previous min, max and safety stock per tier."""
    ri = ReplenishInputs(spark, base)
    vals = ["min_qty", "max_qty", "safety_stock"]
    cols = ["tier", "article_code", "dc_code", "rdc_code", "franchise_code", "start_of_month",
            *[f"{p}_{v}" for v in vals for p in ("current", "previous")]]
    parts = []
    for tier in ("fc", "rdc", "dc"):
        r = _tier_report(ri, tier, lambda t, rd: ri.min_max(t, rd), vals)
        for c in ("rdc_code", "franchise_code"):
            if c not in r.columns:
                r = r.withColumn(c, F.lit(None).cast("string"))
        parts.append(r.select(*cols))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def manual_class_apply(spark: SparkSession, base: str) -> DataFrame:
    return manual_class(Tables(spark, base).manual_overrides)


def manual_min_max_apply(spark: SparkSession, base: str) -> DataFrame:
    return manual_min_max(Tables(spark, base).manual_overrides)
