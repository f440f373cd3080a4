"""Published reports: sales and target reports, pivots, listings, reconciliations.

Reports join facts that are already aggregated (article-shop-week or
coarser) to the master and the shop hierarchy. Year-by-month pivots are
written as twelve conditional sums over one grouped pass, which gives the
fixed m01..m12 layout without a second shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfplan.functions import clean as C
from shelfplan.functions import dates as D
from shelfplan.operators.merge import and_guards, changed_guard, recency_guard, update_from
from shelfplan.operators.persist import materialize
from shelfplan.plans.forecast import ForecastInputs
from shelfplan.plans.ingest import accepted_payloads, replacement_settings
from shelfplan.plans.masters import (article_master, article_prices, article_vendor_master, assign_group_by_price,
                                     assign_group_by_size, best_vendor, franchise_master, grouping_rules, vendor_names)
from shelfplan.plans.sales import RUN_DATE, QTY, article_shop_mapping, daily_sales, dealt_groups, monthly_sales_category
from shelfplan.plans.targets import TargetInputs, allocate_category_target, current_previous
from shelfplan.sources.tables import Tables

MONTH_COLS = [f"m{k:02d}" for k in range(1, 13)]


def month_pivot(df: DataFrame, keys: list[str], month_col: str, value_col: str, scale: int) -> DataFrame:
    """Twelve month columns (rounded to ``scale`` digits, 0 when absent) and their total."""
    dtype = f"decimal(38,{scale})"
    g = df.groupBy(*keys, F.year(month_col).alias("year")).agg(*[
        F.sum(F.when(F.month(month_col) == k, F.col(value_col))).alias(f"_v{k}") for k in range(1, 13)])
    cols = [F.coalesce(F.round(F.col(f"_v{k}").cast("decimal(38,8)"), scale), F.lit(0)).cast(dtype).alias(MONTH_COLS[k - 1])
            for k in range(1, 13)]
    out = g.select(*keys, F.col("year").cast("int").alias("year"), *cols)
    total = sum((F.col(c) for c in MONTH_COLS[1:]), F.col(MONTH_COLS[0]))
    return out.withColumn("total", total.cast(dtype))


# --------------------------------------------------------------------------- sales reports

def sales_week_month(daily: DataFrame, master: DataFrame, shops: DataFrame) -> DataFrame:
    agg = dealt_groups(daily, "article_code", "franchise_code", "start_of_week", "start_of_month").agg(
        F.sum("actual_sales_qty").cast(QTY).alias("actual_sales_qty"),
        F.sum("actual_sales_value").cast(QTY).alias("actual_sales_value"))
    j = (agg.join(master.select("article_code", "cat_mch3_code", "brand", "article_name").hint("shuffle_hash"), on="article_code", how="left")
         .join(shops.select("franchise_code", "dc_code", "rdc_code"), on="franchise_code", how="left"))
    return j.select("dc_code", "rdc_code", "franchise_code", "article_code", "cat_mch3_code", "brand", "article_name",
                    "start_of_week", D.week_sync("start_of_week", "start_of_month").alias("start_of_week_sync"),
                    "start_of_month", "actual_sales_qty", "actual_sales_value",
                    C.safe_ratio(F.col("actual_sales_value"), F.col("actual_sales_qty")).alias("avg_price"))


def sales_by_grain(daily: DataFrame, master: DataFrame, shops: DataFrame, grain: str) -> DataFrame:
    agg = dealt_groups(daily, "article_code", "franchise_code", grain).agg(
        F.sum("actual_sales_qty").cast(QTY).alias("actual_sales_qty"),
        F.sum("actual_sales_value").cast(QTY).alias("actual_sales_value"))
    j = (agg.join(master.select("article_code", "cat_mch3_code", "brand").hint("shuffle_hash"), on="article_code", how="left")
         .join(shops.select("franchise_code", "dc_code", "rdc_code"), on="franchise_code", how="left"))
    return j.select("dc_code", "rdc_code", "franchise_code", "article_code", "cat_mch3_code", "brand", grain,
                    "actual_sales_qty", "actual_sales_value")


def reconcile(daily: DataFrame, report: DataFrame) -> DataFrame:
    """Monthly sums of both sides per article and shop, with 0 where a side has none.

    The rows of both sides are dealt out by their month before they are summed up together. Spark would otherwise sum
    them in the task that made the report from them, on top of the sums that this task holds already.
    """
    keys = ["article_code", "franchise_code", "start_of_month"]
    sides = {"source": daily, "report": report}
    rows = reduce(DataFrame.unionByName, [
        df.select(*keys, *[F.when(F.lit(side == name), F.col(f"actual_sales_{m}")).alias(f"{name}_{m}") for m in ("qty", "value") for name in sides])
        for side, df in sides.items()])
    sums = rows.repartition(*keys).groupBy(*keys).agg(*[
        F.coalesce(F.sum(f"{name}_{m}"), F.lit(0)).cast(QTY).alias(f"{name}_{m}") for m in ("qty", "value") for name in sides])
    return sums.select("*", *[(F.round(f"source_{m}", 2) == F.round(f"report_{m}", 2)).alias(f"{m}_equal") for m in ("qty", "value")])


def reconcile_by_category(rec: DataFrame, master: DataFrame) -> DataFrame:
    j = rec.join(master.select("article_code", "cat_mch3_code"), on="article_code", how="left")
    g = j.groupBy("cat_mch3_code", "start_of_month").agg(
        *[F.sum(c).cast(QTY).alias(c) for c in ("source_qty", "report_qty", "source_value", "report_value")])
    return g.select("cat_mch3_code", "start_of_month", "source_qty", "report_qty", "source_value", "report_value",
                    (F.col("source_qty") - F.col("report_qty")).between(-1, 1).alias("qty_ok"),
                    (F.col("source_value") - F.col("report_value")).between(-1, 1).alias("value_ok"))


# --------------------------------------------------------------------------- master reports

BLANK_TOKEN = ""


def grouping_report(rules: DataFrame, assignments: DataFrame, master: DataFrame) -> DataFrame:
    a = assignments.join(master.select("article_code", "cat_mc_code"), on="article_code", how="inner")
    counts = a.groupBy("cat_mc_code", "cat_group_id").agg(F.countDistinct("article_code").alias("article_count"))
    j = rules.join(counts, on=["cat_mc_code", "cat_group_id"], how="left")
    blank = F.col("tile_size").isNull() & F.col("sales_price_min").isNull() & F.col("sales_price_max").isNull()
    return j.select("table_map_key", "cat_group_id", "cat_mc_code",
                    F.when(blank, F.lit(BLANK_TOKEN)).otherwise(F.col("tile_size")).alias("tile_size"),
                    "sales_price_min", "sales_price_max",
                    F.coalesce("article_count", F.lit(0)).cast("bigint").alias("article_count"))


def article_master_report(master: DataFrame, prices: DataFrame, vendor: DataFrame) -> DataFrame:
    z = F.lit(0).cast(C.AMOUNT)
    j = (master.join(prices.select("article_code", "sales_price", "sales_price_pro"), on="article_code", how="left")
         .join(vendor.select("article_code", "vendor_code", "purchase_price"), on="article_code", how="left"))
    return j.select("article_code", "article_name", "cat_mch3_code", "brand",
                    F.coalesce("sales_price", z).alias("sales_price"), F.coalesce("sales_price_pro", z).alias("sales_price_pro"),
                    "vendor_code", F.coalesce("purchase_price", z).alias("purchase_price"))


def category_list(master: DataFrame) -> DataFrame:
    d = master.select("cat_mch3_code", "cat_mch2_code", "cat_mch1_code", "brand").distinct()
    return d.select(F.concat_ws("|", C.null_as_blank("cat_mch1_code"), C.null_as_blank("brand")).alias("cat_mch1_code_brand"),
                    "cat_mch3_code", "cat_mch2_code", "cat_mch1_code", "brand")


# --------------------------------------------------------------------------- listings

def channels(shops: DataFrame) -> DataFrame:
    """Every shop, regional hub and central code of the hierarchy with its latest name."""
    fc = shops.select(F.trim("franchise_code").alias("channel_code"), F.lit("fc").alias("channel_type"),
                      F.col("franchise_name").alias("channel_name"))
    rdc = shops.select(F.trim("rdc_code").alias("channel_code"), F.lit("rdc").alias("channel_type"),
                       F.col("rdc_name").alias("channel_name"))
    dc = shops.select(F.trim("dc_code").alias("channel_code"), F.lit("dc").alias("channel_type"),
                      F.col("dc_name").alias("channel_name"))
    allc = fc.unionByName(rdc).unionByName(dc).filter(F.col("channel_code").isNotNull())
    return allc.groupBy("channel_code", "channel_type").agg(F.max("channel_name").alias("channel_name"))


def active_articles(master: DataFrame) -> DataFrame:
    return master.filter(F.col("bss_item_status").isNotNull() & (F.lower("bss_item_status") != "inactive"))


def all_channel_listing(master: DataFrame, shops: DataFrame) -> DataFrame:
    """Active articles x channels; the channel list is bounded by the shop count and broadcast."""
    ch = channels(shops)
    arts = active_articles(master).select("article_code")
    return arts.crossJoin(F.broadcast(ch)).select("channel_code", "channel_type", "article_code", "channel_name")


def dense_ids(df: DataFrame, id_col: str = "listing_id") -> DataFrame:
    """Ids 1..n without a global window: per-partition counts give each partition its offset."""
    base = materialize(df.withColumn("_mid", F.monotonically_increasing_id()).withColumn("_pid", F.spark_partition_id()))
    counts = base.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    j = base.join(F.broadcast(offsets.select("_pid", "_off")), on="_pid", how="inner")
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return j.withColumn(id_col, (F.col("_off") + local + 1).cast("bigint")).drop("_mid", "_pid", "_off")


LISTED_ATTRIBUTES = ["article_name", "cat_mch3_code", "cat_mch2_code", "cat_mch1_code", "brand"]


def vendor_listing(vendor_master: DataFrame, names: DataFrame, master: DataFrame) -> DataFrame:
    """Vendor-channel slice of the listing: newest vendor record per pair.

    Vendors keep no stock, so the quantities are 0 for articles that can be sold (standard,
    ready or out of stock) and empty for the others.
    """
    active = F.coalesce((F.lower("bss_item_flag") == "standard") & F.lower("bss_item_status").isin("ready", "out of stock"), F.lit(False))
    articles = master.select("article_code", *LISTED_ATTRIBUTES, active.alias("_active"))
    no_stock = F.when(F.col("_active"), F.lit(0)).cast("bigint")
    return vendor_master.join(articles, on="article_code").join(names, on="vendor_code", how="left").select(
        F.col("vendor_code").alias("channel_code"), F.lit("vendor").alias("channel_type"), "article_code",
        F.col("vendor_name").alias("channel_name"), *LISTED_ATTRIBUTES, F.when(F.col("_active"), "Y").otherwise("N").alias("active_flag"),
        "purchase_price", "discount_1", no_stock.alias("min_qty"), no_stock.alias("max_qty"))


# --------------------------------------------------------------------------- queries over a table folder

class ReportInputs:
    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.t = Tables(spark, base)
        self._master = None
        self._daily = None

    @property
    def master(self):
        if self._master is None:
            self._master = article_master(self.t.article_extract)
        return self._master

    def daily(self):
        if self._daily is None:
            self._daily = daily_sales(self.t.sales_extract, self.master)
        return self._daily

    @property
    def shops(self):
        return franchise_master(self.t.tier_caps)

    def week_month(self):
        return sales_week_month(self.daily(), self.master, self.shops)


def report_sales_week_month(spark: SparkSession, base: str) -> DataFrame:
    return ReportInputs(spark, base).week_month()


def report_sales_weekly(spark: SparkSession, base: str) -> DataFrame:
    r = ReportInputs(spark, base)
    return sales_by_grain(r.daily(), r.master, r.shops, "start_of_week")


def report_sales_monthly(spark: SparkSession, base: str, run_date=RUN_DATE, sla_months: int = 1) -> DataFrame:
    r = ReportInputs(spark, base)
    hi = D.add_months(D.first_of_month(D.to_date(run_date)), -sla_months)
    out = sales_by_grain(r.daily(), r.master, r.shops, "start_of_month")
    return out.filter(F.col("start_of_month") <= F.lit(hi))


def reconcile_report_vs_source(spark: SparkSession, base: str) -> DataFrame:
    r = ReportInputs(spark, base)
    return reconcile(r.daily(), r.week_month())


def reconcile_category_tolerance(spark: SparkSession, base: str) -> DataFrame:
    r = ReportInputs(spark, base)
    return reconcile_by_category(reconcile(r.daily(), r.week_month()), r.master)


def report_grouping_rules(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    master = article_master(t.article_extract)
    rules = grouping_rules(t.grouping_extract)
    prices = article_prices(t.price_extract, master)
    assign = assign_group_by_price(master, prices, rules).unionByName(assign_group_by_size(master, rules))
    return grouping_report(rules, assign, master)


def report_article_master(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    master = article_master(t.article_extract)
    return article_master_report(master, article_prices(t.price_extract, master), best_vendor(t.vendor_extract, master))


def report_category_list(spark: SparkSession, base: str) -> DataFrame:
    return category_list(article_master(Tables(spark, base).article_extract))


def brand_year_actual_pivot(spark: SparkSession, base: str) -> DataFrame:
    r = ReportInputs(spark, base)
    pre = r.daily().groupBy("article_code", "start_of_month").agg(F.sum("actual_sales_value").alias("v"))
    j = pre.join(r.master.select("article_code", "cat_mch1_code", "brand"), on="article_code", how="inner")
    return month_pivot(j, ["cat_mch1_code", "brand"], "start_of_month", "v", 2)


def category_actual_pivot(spark: SparkSession, base: str) -> DataFrame:
    r = ReportInputs(spark, base)
    m = monthly_sales_category(r.daily(), r.master)
    return month_pivot(m, ["cat_mch3_code"], "start_of_month", "actual_sales_value", 2)


def _kind_pivot(cp: DataFrame, keys: list[str], scale: int) -> DataFrame:
    parts = []
    for kind, col in (("current", "current_target"), ("previous", "previous_target")):
        rows = cp.select(*keys, "start_of_month", F.col(col).alias("v"))
        present = rows.filter(F.col("v").isNotNull()).select(*keys, F.year("start_of_month").alias("year")).distinct()
        p = month_pivot(rows, keys, "start_of_month", "v", scale)
        p = p.join(present, on=[*keys, "year"], how="left_semi").withColumn("kind", F.lit(kind))
        parts.append(p.select(*keys, "year", "kind", *MONTH_COLS, "total"))
    return parts[0].unionByName(parts[1])


def category_target_pivot(spark: SparkSession, base: str) -> DataFrame:
    cp = current_previous(Tables(spark, base).sales_targets, "mch3", "cat_mch3_code")
    return _kind_pivot(cp, ["cat_mch3_code"], 0)


def brand_year_target_pivot(spark: SparkSession, base: str) -> DataFrame:
    """Brand targets by year: 'current' from the current category targets, 'previous' where they changed.

    Both kinds allocate the category targets to articles by the same day
    shares and sum per (sub-category, brand, month); the previous row is
    kept only when it differs from the current one in some month.
    """
    ti = TargetInputs(spark, base)
    cat = ti.category()
    master = ti.master
    daily = ti.daily()
    cur = allocate_category_target(spark, daily, master, cat)
    prev = allocate_category_target(spark, daily, master, cat.select(
        "cat_mch3_code", "start_of_month", F.col("previous_target").alias("current_target")))
    keys = ["cat_mch1_code", "brand"]

    def brand_months(a):
        j = a.join(master.select("article_code", "cat_mch1_code", "brand"), on="article_code", how="inner")
        return j.groupBy(*keys, "start_of_month").agg(F.sum("sales_target_value").alias("v"))
    pc = month_pivot(brand_months(cur), keys, "start_of_month", "v", 0).withColumn("kind", F.lit("current"))
    pp = month_pivot(brand_months(prev), keys, "start_of_month", "v", 0).withColumn("kind", F.lit("previous"))
    changed = pp.alias("p").join(pc.alias("c"), on=[*keys, "year"], how="left").filter(
        C.any_of([~F.col(f"p.{m}").eqNullSafe(F.col(f"c.{m}")) for m in MONTH_COLS])
        & C.any_of([F.col(f"p.{m}") != 0 for m in MONTH_COLS])).select(*keys, "year", *[F.col(f"p.{m}") for m in MONTH_COLS],
                                                                       F.col("p.total"), F.col("p.kind"))
    cols = [*keys, "year", "kind", *MONTH_COLS, "total"]
    return pc.select(*cols).unionByName(changed.select(*cols))


def _brand_key(df: DataFrame) -> F.Column:
    return F.concat_ws("|", C.null_as_blank("cat_mch1_code"), C.null_as_blank("brand")).alias("cat_mch1_code_brand")


def _brand_measures(spark: SparkSession, base: str, which: set[str]) -> DataFrame:
    keys = ["cat_mch1_code_brand", "month", "year"]
    parts = []
    fi = ForecastInputs(spark, base)
    master = fi.master.select("article_code", "cat_mch1_code", "brand")

    def per_key(df, date_col, value_col, name):
        pre = df.groupBy("article_code", F.col(date_col).alias("_m")).agg(F.sum(value_col).alias("_v"))
        j = pre.join(master, on="article_code", how="inner")
        return j.groupBy(_brand_key(j), F.month("_m").alias("month"), F.year("_m").alias("year")).agg(
            F.sum("_v").cast("double").alias(name))
    if "actual" in which:
        parts.append(per_key(fi.daily(), "start_of_month", "actual_sales_value", "actual_value"))
    if "forecast" in which:
        pub = fi.published()
        parts.append(per_key(pub, "forecast_month", "forecast_value", "forecast_value"))
    if "target" in which:
        tgt = TargetInputs(spark, base).article_from_category_shop()
        parts.append(per_key(tgt, "start_of_month", "sales_target_value", "target_value"))
    out = parts[0]
    for p in parts[1:]:
        out = out.join(p, on=keys, how="full_outer")
    return out


def brand_month_report(spark: SparkSession, base: str) -> DataFrame:
    m = _brand_measures(spark, base, {"actual", "forecast", "target"})
    return m.select("cat_mch1_code_brand", F.col("month").cast("int"), F.col("year").cast("int"),
                    "actual_value", "forecast_value", "target_value")


def brand_report_forecast_only(spark: SparkSession, base: str) -> DataFrame:
    m = _brand_measures(spark, base, {"forecast"})
    return m.select("cat_mch1_code_brand", F.col("month").cast("int"), F.col("year").cast("int"), "forecast_value")


def brand_report_target_only(spark: SparkSession, base: str) -> DataFrame:
    m = _brand_measures(spark, base, {"target"})
    return m.select("cat_mch1_code_brand", F.col("month").cast("int"), F.col("year").cast("int"), "target_value")


def brand_report_actual_only(spark: SparkSession, base: str) -> DataFrame:
    m = _brand_measures(spark, base, {"actual"})
    return m.select("cat_mch1_code_brand", F.col("month").cast("int"), F.col("year").cast("int"), "actual_value")


def actual_vs_forecast_category(spark: SparkSession, base: str) -> DataFrame:
    fi = ForecastInputs(spark, base)
    act = fi.monthly().select("cat_mch3_code", "start_of_month",
                              F.col("actual_sales_value").cast("double").alias("actual_value"))
    fc = fi.category().select("cat_mch3_code", F.col("forecast_month").alias("start_of_month"), "forecast_value")
    j = act.join(fc, on=["cat_mch3_code", "start_of_month"], how="full_outer")
    return j.select("cat_mch3_code", "start_of_month", "actual_value", "forecast_value",
                    (F.col("actual_value") - F.col("forecast_value")).alias("diff"))


def actual_vs_forecast_category_shop(spark: SparkSession, base: str) -> DataFrame:
    fi = ForecastInputs(spark, base)
    cats = fi.master.select("article_code", "cat_mch3_code")
    keys = ["cat_mch3_code", "franchise_code", "start_of_month"]
    act = fi.daily().groupBy("article_code", "franchise_code", "start_of_month").agg(F.sum("actual_sales_value").alias("v"))
    act = act.join(cats, on="article_code", how="inner").groupBy(*keys).agg(F.sum("v").cast("double").alias("actual_value"))
    fc = fi.article().groupBy("article_code", "franchise_code", F.col("forecast_month").alias("start_of_month")).agg(
        F.sum("forecast_value").alias("v"))
    fc = fc.join(cats, on="article_code", how="inner").groupBy(*keys).agg(F.sum("v").alias("forecast_value"))
    return act.join(fc, on=keys, how="full_outer").select(*keys, "actual_value", "forecast_value")


def listing_all_channels(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return all_channel_listing(article_master(t.article_extract), franchise_master(t.tier_caps))


def renumber_listing_ids(spark: SparkSession, base: str) -> DataFrame:
    rows = listing_all_channels(spark, base).select("channel_code", "channel_type", "article_code")
    return dense_ids(rows).select("listing_id", "channel_code", "channel_type", "article_code")


def listing_vendor_channel(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    master = article_master(t.article_extract)
    return vendor_listing(article_vendor_master(t.vendor_extract), vendor_names(t.vendor_extract), master)


def listing_tier_channels(spark: SparkSession, base: str) -> DataFrame:
    """Listing rows of every tier channel with the current class and min/max quantities."""
    from shelfplan.plans.replenish import ReplenishInputs
    ri = ReplenishInputs(spark, base)
    parts = []
    for tier, code in (("fc", "franchise_code"), ("rdc", "rdc_code"), ("dc", "dc_code")):
        mm = ri.min_max(tier)
        parts.append(mm.select(F.col(code).alias("channel_code"), F.lit(tier).alias("channel_type"), "article_code",
                               "product_class", "safety_stock", "min_qty", "max_qty"))
    rows = parts[0].unionByName(parts[1]).unionByName(parts[2])
    articles = ri.article_master().select("article_code", *LISTED_ATTRIBUTES)
    return rows.join(articles, on="article_code").join(channels(ri.shops), on=["channel_code", "channel_type"], how="left").select(
        "channel_code", "channel_type", "article_code", "channel_name", *LISTED_ATTRIBUTES, "product_class", "safety_stock", "min_qty", "max_qty")


def mapping_refresh_from_master(spark: SparkSession, base: str, run_date=RUN_DATE) -> DataFrame:
    """Mapping rows with changed master attributes pushed on.

    The stored mapping is the one of the previous month's run, with the master as it
    stood then. A row changes only where its category or brand differs from today's
    master and the master version is not older than the stored one.
    """
    r = ReportInputs(spark, base)
    prev_run = D.add_months(D.to_date(run_date), -1)
    versions = r.t.article_extract.filter(F.coalesce(C.parse_date("update_date") <= F.lit(prev_run), F.lit(True)))
    stored = refreshable_mapping(article_shop_mapping(r.daily(), article_master(versions), run_date=prev_run), article_master(versions))
    return refresh_mapping(stored, r.master)


def refreshable_mapping(mapping: DataFrame, master: DataFrame) -> DataFrame:
    """``mapping`` with the update date of the master version that its attributes come from."""
    return mapping.drop("update_date").join(master.select("article_code", "update_date"), on="article_code", how="left")


def refresh_mapping(stored: DataFrame, master: DataFrame) -> DataFrame:
    attrs = master.select("article_code", "cat_mch3_code", "brand", "update_date")
    mapping_keys = stored.select("article_code", "franchise_code")
    src = mapping_keys.join(attrs, on="article_code", how="inner")
    newer = and_guards(changed_guard(["cat_mch3_code", "brand"]), recency_guard())
    res = update_from(stored, src, ["article_code", "franchise_code"], guard=newer,
                      update_columns=["cat_mch3_code", "brand", "update_date"])
    return res.table


def replacement_to_mapping(spark: SparkSession, base: str) -> DataFrame:
    r = ReportInputs(spark, base)
    rep = replacement_settings(accepted_payloads(r.t.payloads), r.master)
    pairs = article_shop_mapping(r.daily(), r.master).select("article_code", "franchise_code")
    return pairs.join(rep, on="article_code", how="inner").select(
        "article_code", "franchise_code", "article_replace_code", "replace_start", "replace_end")

