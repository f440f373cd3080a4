"""Master data jobs: article master, prices, vendors, shop hierarchy, calendar, grouping.

Each builder takes raw extract DataFrames and returns the cleaned master
rows; the ``*_query`` style functions at the bottom read the inputs from a
table folder. Masters are small next to the sales facts (thousands to a
few million rows); joins against them are left to AQE, which broadcasts a
master when its runtime size is under the broadcast threshold and
sort-merges otherwise.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfplan.functions import clean as C
from shelfplan.functions import dates as D
from shelfplan.operators.latest import latest_rows, latest_rows_each, pick_any, pick_first, pick_latest
from shelfplan.sources.tables import Tables

DEFAULT_BRAND = "NO BRAND"
# Category codes that are packaging or service articles, not merchandise.
EXCLUDED_MCH3 = ["zpack", "zartl"]
# Top categories grouped by tile size and by sales price range.
SIZE_CATEGORIES = ["C"]
PRICE_CATEGORIES = ["B"]
# Cancelled grouping rules carry this word in both price columns.
CANCELLED_WORD = "ยกเลิก"


# --------------------------------------------------------------------------- article master

def article_master(article_extract: DataFrame, default_brand: str = DEFAULT_BRAND,
                   excluded_mch3: list[str] = EXCLUDED_MCH3) -> DataFrame:
    """Newest structure version per article, cleaned, one row per article_code.

    The newest version is chosen per trimmed article by (create_on,
    update_date) among rows with a non-blank article and update_date; the
    category filter (one-letter top category, not a packaging code) is
    applied to the chosen rows.
    """
    a = (article_extract
         .withColumn("_article", F.trim("article"))
         .withColumn("_create_on", C.parse_date("create_on"))
         .withColumn("_update_date", C.parse_date("update_date"))
         .filter(~C.is_blank("article") & ~C.is_blank("update_date")))
    newest = latest_rows(a, ["_article"], ["_create_on", "_update_date"])
    mch3 = F.trim("cat_mch3_code")
    kept = newest.filter((F.length(mch3) == 1) & ~F.lower(mch3).isin(*excluded_mch3))
    status = F.trim("bss_item_status")
    out = kept.select(
        C.article_code("_article").alias("article_code"),
        C.blank_to_null("article_name_text").alias("article_name"),
        F.col("cat_mch3_code"), F.col("cat_mch2_code"), F.col("cat_mch1_code"), F.col("cat_mc_code"),
        F.upper(F.coalesce(C.blank_to_null("attribute_zbrand"), F.lit(default_brand))).alias("brand"),
        C.blank_to_null("attribute_ztile_size").alias("tile_size"),
        C.yes_no_flag("batch_flag").alias("batch_flag"),
        F.when((F.lower(status) == "out of stock")
               & (C.is_blank("start_out_of_stock") | C.is_blank("end_out_of_stock")), F.lit("READY"))
         .otherwise(C.blank_to_null("bss_item_status")).alias("bss_item_status"),
        C.blank_to_null("bss_item_flag").alias("bss_item_flag"),
        C.blank_to_null("attribute_zitem_flag").alias("item_flag"),
        C.blank_to_null("uom_code").alias("sales_uom"),
        F.col("_update_date").alias("update_date"),
    )
    return pick_any(out, ["article_code"])


MASTER_COLUMNS = ["article_code", "article_name", "cat_mch3_code", "cat_mch2_code", "cat_mch1_code",
                  "cat_mc_code", "brand", "tile_size", "batch_flag", "bss_item_status", "update_date"]


def article_prices(price_extract: DataFrame, master: DataFrame) -> DataFrame:
    """Newest normal and promotion price per master article."""
    p = (price_extract
         .filter(~C.is_blank("update_date"))
         .withColumn("article_code", C.article_code("article"))
         .withColumn("_create", C.parse_date("create_date"))
         .withColumn("_update", C.parse_date("update_date")))
    rows = p.select(
        "article_code", "_create", "_update",
        C.parse_amount("sales_normal_price").alias("sales_price"),
        C.parse_amount("sales_promotion_price").alias("sales_price_pro"),
        F.coalesce(C.parse_date("sales_promotion_start_date"), D.lit_date(C.OPEN_START)).alias("sales_pro_start"),
        F.coalesce(C.parse_date("sales_promotion_end_date"), D.lit_date(C.OPEN_END)).alias("sales_pro_end"),
    )
    rows = pick_latest(rows, ["article_code"], ["_create", "_update"]).drop("_create", "_update")
    return rows.join(master.select("article_code"), on="article_code", how="left_semi")


def best_vendor(vendor_extract: DataFrame, master: DataFrame) -> DataFrame:
    """Preferred vendor per master article and its purchase terms.

    Among the newest records of an article (greatest create and update date),
    the vendor class digit (first digit of the code, blank or 0 meaning 9)
    wins first, then the higher purchase price, the later end date and the
    vendor name.
    """
    v = (vendor_extract
         .withColumn("_article", F.trim("article"))
         .withColumn("_create", C.parse_date("create_date"))
         .withColumn("_update", C.parse_date("update_date")))
    newest = latest_rows_each(v, ["_article"], ["_create", "_update"])
    newest = newest.filter(~C.is_blank("update_date") & ~C.is_blank("article"))
    vc = C.blank_to_null("vendor_code")
    digit = F.substring(F.coalesce(F.when(vc != "0", vc), F.lit("9")), 1, 1).try_cast("int")
    price = C.parse_amount("po_price")
    end = C.parse_date("purchase_info_end_date")
    name = F.trim("vendor_name")
    rows = newest.select(
        C.article_code("_article").alias("article_code"),
        vc.alias("vendor_code"),
        C.blank_to_null("vendor_name").alias("vendor_name"),
        price.alias("purchase_price"),
        C.parse_date("purchase_info_start_date").alias("purchase_start"),
        end.alias("purchase_end"),
        C.parse_number_or_zero("moq").alias("moq"),
        C.parse_number_or_zero("lead_time", "smallint").alias("lead_time"),
        digit.alias("_digit"), name.alias("_name"),
    )
    sort = [F.col("_digit").isNull(), F.col("_digit"), F.col("purchase_price").isNull(), -F.col("purchase_price"),
            F.col("purchase_end").isNull(), -F.datediff(F.col("purchase_end"), F.lit(dt.date(1970, 1, 1))),
            F.col("_name").isNull(), F.col("_name")]
    best = pick_first(rows, ["article_code"], sort).drop("_digit", "_name")
    return best.join(master.select("article_code"), on="article_code", how="left_semi")


def article_vendor_master(vendor_extract: DataFrame) -> DataFrame:
    """Newest purchase record per (vendor, article) with discount multipliers."""
    v = (vendor_extract
         .filter(~C.is_blank("article") & ~C.is_blank("vendor_code"))
         .withColumn("article_code", C.article_code("article"))
         .withColumn("vendor_code", F.trim("vendor_code"))
         .withColumn("_create", C.parse_date("create_date"))
         .withColumn("_update", C.parse_date("update_date")))
    rows = v.select(
        "vendor_code", "article_code", "_create", "_update",
        C.parse_amount("po_price").alias("purchase_price"),
        C.parse_date("purchase_info_start_date").alias("purchase_start"),
        C.parse_date("purchase_info_end_date").alias("purchase_end"),
        *[C.percent_multiplier(f"discount_{k}").alias(f"discount_{k}") for k in range(1, 11)],
    )
    return pick_latest(rows, ["vendor_code", "article_code"], ["_create", "_update"]).drop("_create", "_update")


def vendor_names(vendor_extract: DataFrame) -> DataFrame:
    """Newest name of each vendor."""
    named = vendor_extract.select(F.trim("vendor_code").alias("vendor_code"), C.blank_to_null("vendor_name").alias("vendor_name"),
                                  C.parse_date("create_date").alias("_create"), C.parse_date("update_date").alias("_update"))
    return named.filter("vendor_name is not null").groupBy("vendor_code").agg(
        F.max_by("vendor_name", F.struct("_create", "_update", "vendor_name")).alias("vendor_name"))


# --------------------------------------------------------------------------- shop hierarchy

def franchise_master(tier_caps: DataFrame) -> DataFrame:
    """Shop hierarchy with the latest names, caps and lead times of all three tiers."""
    t = tier_caps.select(
        F.lower(F.trim("tier")).alias("tier"),
        C.blank_to_null("dc_code").alias("dc_code"), C.blank_to_null("dc_name").alias("dc_name"),
        C.blank_to_null("rdc_code").alias("rdc_code"), C.blank_to_null("rdc_name").alias("rdc_name"),
        C.blank_to_null("franchise_code").alias("franchise_code"),
        C.blank_to_null("franchise_name").alias("franchise_name"),
        F.col("lead_time").cast("smallint").alias("lead_time"),
        F.col("inventory_cap_value").cast(C.AMOUNT).alias("cap"),
        F.col("update_date"),
    )
    fc = pick_latest(t.filter((F.col("tier") == "fc") & F.col("franchise_code").isNotNull()),
                     ["franchise_code"], ["update_date"])
    rdc = pick_latest(t.filter((F.col("tier") == "rdc") & F.col("rdc_code").isNotNull()),
                      ["rdc_code"], ["update_date"])
    dc = pick_latest(t.filter((F.col("tier") == "dc") & F.col("dc_code").isNotNull()),
                     ["dc_code"], ["update_date"])
    r = rdc.select("rdc_code", F.col("rdc_name").alias("r_name"), F.col("cap").alias("cap_rdc"),
                   F.col("lead_time").alias("lt_rdc"), F.col("update_date").alias("ud_rdc"))
    d = dc.select("dc_code", F.col("dc_name").alias("d_name"), F.col("cap").alias("cap_dc"),
                  F.col("lead_time").alias("lt_dc"), F.col("update_date").alias("ud_dc"))
    j = fc.join(F.broadcast(r), on="rdc_code", how="left").join(F.broadcast(d), on="dc_code", how="left")
    eq_r = F.coalesce(F.col("franchise_code") == F.col("rdc_code"), F.lit(False))
    eq_d = F.coalesce(F.col("franchise_code") == F.col("dc_code"), F.lit(False))
    flag = (F.when(eq_r & eq_d, "DRF").when(eq_r, "RF").when(eq_d, "DF").otherwise("F"))
    return j.select(
        "franchise_code", F.lit(1).cast("smallint").alias("franchise_priority"),
        "franchise_name", "rdc_code", F.col("r_name").alias("rdc_name"),
        "dc_code", F.col("d_name").alias("dc_name"),
        F.col("cap").alias("inventory_cap_value_fc"), F.col("cap_rdc").alias("inventory_cap_value_rdc"),
        F.col("cap_dc").alias("inventory_cap_value_dc"),
        F.col("lead_time").alias("lead_time_fc"), F.col("lt_rdc").alias("lead_time_rdc"),
        F.col("lt_dc").alias("lead_time_dc"),
        flag.alias("relation_flag"),
        F.greatest("update_date", "ud_rdc", "ud_dc").cast("date").alias("update_date"),
    )


# --------------------------------------------------------------------------- calendar

def date_master(spark: SparkSession, sales_extract: DataFrame, run_date: str | dt.date = "2024-07-01",
                window_months: int = 3, sla_days: int = 1) -> DataFrame:
    """Day calendar from (first sales month - window) to (run date - sla).

    The start comes from one global ``min`` aggregate; the days are
    generated with ``sequence`` on that single row, then exploded.
    """
    run = D.to_date(run_date)
    end = run - dt.timedelta(days=sla_days)
    first = sales_extract.agg(F.min(C.parse_date("create_date")).alias("first"))
    spine = first.select(F.explode(F.sequence(
        F.add_months(F.trunc("first", "month"), -window_months), F.lit(end).cast("date"),
        F.expr("interval 1 day"))).alias("data_date")).filter(F.col("data_date").isNotNull())
    return spine.select(
        "data_date",
        F.dayofmonth("data_date").alias("day"), F.month("data_date").alias("month"),
        F.year("data_date").alias("year"), D.day_of_week_sunday0("data_date").alias("dow"),
        D.week_start("data_date").alias("start_of_week"), D.month_start("data_date").alias("start_of_month"),
    )


# --------------------------------------------------------------------------- grouping rules

def grouping_rules(grouping_extract: DataFrame) -> DataFrame:
    """Newest grouping rule per category group, keyed by category and size or price range."""
    g = (grouping_extract
         .withColumn("_create", C.parse_date("create_date"))
         .withColumn("_update", C.parse_date("update_date")))
    keys = ["cat_mch1_code", "cat_mc_code", "group_id"]
    best = g.groupBy(*keys).agg(F.max("_create").alias("_mc"), F.max("_update").alias("_mu"))
    valid = g.filter(~C.is_blank("group_id") & ~C.is_blank("cat_mch1_code") & ~C.is_blank("cat_mc_code")
                     & ~C.is_blank("update_date")
                     & ~(F.coalesce(F.trim("sales_price_min") == CANCELLED_WORD, F.lit(False))
                         & F.coalesce(F.trim("sales_price_max") == CANCELLED_WORD, F.lit(False))))
    kept = valid.join(best, on=keys, how="inner").filter((F.col("_create") == F.col("_mc"))
                                                         & (F.col("_update") == F.col("_mu")))
    tile = F.upper(C.blank_to_null("attribute_ztile_size"))
    price_key = F.concat_ws("|", C.null_as_blank("sales_price_min"), C.null_as_blank("sales_price_max"))
    rows = kept.select(
        F.concat_ws("|", C.null_as_blank("cat_mc_code"), F.coalesce(tile, price_key)).alias("table_map_key"),
        F.concat_ws("-GP-", C.null_as_blank("cat_mch3_code"), C.null_as_blank("group_id")).alias("cat_group_id"),
        "cat_mch3_code", "cat_mc_code", tile.alias("tile_size"),
        C.blank_to_null("sales_price_min").try_cast(C.AMOUNT).alias("sales_price_min"),
        C.blank_to_null("sales_price_max").try_cast(C.AMOUNT).alias("sales_price_max"),
        F.col("_update").alias("update_date"),
    )
    return pick_latest(rows, ["table_map_key"], ["update_date"])


def assign_group_by_price(master: DataFrame, prices: DataFrame, rules: DataFrame,
                          categories: list[str] = PRICE_CATEGORIES) -> DataFrame:
    """Group of each price-grouped article: the rule whose (min, max] holds its price.

    Range join: equi-join on the fine category, the price test as a post
    filter.
    """
    arts = (master.filter(F.col("cat_mch3_code").isin(*categories))
            .join(prices.select("article_code", "sales_price"), on="article_code", how="left")
            .withColumn("sales_price", F.coalesce("sales_price", F.lit(0).cast(C.AMOUNT))))
    r = rules.filter(F.col("sales_price_min").isNotNull() & F.col("sales_price_max").isNotNull()).select(
        "cat_mc_code", "cat_group_id", F.col("sales_price_min").alias("_min"), F.col("sales_price_max").alias("_max"))
    m = arts.join(r, on="cat_mc_code", how="inner").filter(
        (F.col("sales_price") > F.col("_min")) & (F.col("sales_price") <= F.col("_max")))
    return pick_any(m.select("article_code", "cat_group_id"), ["article_code"])


def assign_group_by_size(master: DataFrame, rules: DataFrame,
                         categories: list[str] = SIZE_CATEGORIES) -> DataFrame:
    """Group of each size-grouped article: the rule of its upper-cased tile size.

    An article without tile size matches a rule whose size is the blank token.
    """
    arts = master.filter(F.col("cat_mch3_code").isin(*categories)).withColumn(
        "_size", F.coalesce(F.upper(F.trim("tile_size")), F.lit("")))
    r = rules.filter(F.col("tile_size").isNotNull() | (F.col("sales_price_min").isNull()
                                                        & F.col("sales_price_max").isNull())).select(
        "cat_mc_code", "cat_group_id", F.coalesce(F.col("tile_size"), F.lit("")).alias("_size"))
    m = arts.join(r, on=["cat_mc_code", "_size"], how="inner")
    return pick_any(m.select("article_code", "cat_group_id"), ["article_code"])


def planning_master(t: Tables, master: DataFrame | None = None) -> DataFrame:
    """Article master with prices, preferred vendor and category group attached."""
    master = master if master is not None else article_master(t.article_extract)
    prices = article_prices(t.price_extract, master)
    vendor = best_vendor(t.vendor_extract, master)
    rules = grouping_rules(t.grouping_extract)
    groups = assign_group_by_price(master, prices, rules).unionByName(assign_group_by_size(master, rules))
    return (master
            .join(prices, on="article_code", how="left")
            .join(vendor, on="article_code", how="left")
            .join(pick_any(groups, ["article_code"]), on="article_code", how="left")
            .withColumn("sales_price", F.coalesce("sales_price", F.lit(0).cast(C.AMOUNT)))
            .withColumn("sales_price_pro", F.coalesce("sales_price_pro", F.lit(0).cast(C.AMOUNT)))
            .withColumn("purchase_price", F.coalesce("purchase_price", F.lit(0).cast(C.AMOUNT)))
            .withColumn("lead_time", F.coalesce("lead_time", F.lit(0).cast("smallint"))))


# --------------------------------------------------------------------------- queries over a table folder

def article_master_query(spark: SparkSession, base: str) -> DataFrame:
    return article_master(Tables(spark, base).article_extract).select(*MASTER_COLUMNS)


def article_price_update(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return article_prices(t.price_extract, article_master(t.article_extract))


def article_best_vendor(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return best_vendor(t.vendor_extract, article_master(t.article_extract))


def article_vendor_master_query(spark: SparkSession, base: str) -> DataFrame:
    return article_vendor_master(Tables(spark, base).vendor_extract)


def franchise_master_query(spark: SparkSession, base: str) -> DataFrame:
    return franchise_master(Tables(spark, base).tier_caps)


def date_master_query(spark: SparkSession, base: str) -> DataFrame:
    return date_master(spark, Tables(spark, base).sales_extract)


def grouping_rules_query(spark: SparkSession, base: str) -> DataFrame:
    return grouping_rules(Tables(spark, base).grouping_extract)


def assign_group_by_price_query(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    master = article_master(t.article_extract)
    return assign_group_by_price(master, article_prices(t.price_extract, master), grouping_rules(t.grouping_extract))


def assign_group_by_size_query(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return assign_group_by_size(article_master(t.article_extract), grouping_rules(t.grouping_extract))
