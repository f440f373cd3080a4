"""Ingest jobs: validate requests, flatten bodies, apply them to keyed inputs.

Requests are checked rule by rule and split into accepted and quarantined
rows (with the first failed rule), never by raising. Accepted bodies are
flattened with explicit schemas and merged into the keyed input tables.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfplan.functions import clean as C
from shelfplan.functions.stats import normal_quantile
from shelfplan.operators.latest import pick_latest
from shelfplan.plans.masters import article_master
from shelfplan.sources.payloads import batch_time, json_objects, nested_items, payload_items
from shelfplan.session import ship_package
from shelfplan.sources.tables import Tables

# Declared columns per ingest target, keys first, and the key columns.
TARGET_COLUMNS = {
    "lead_time_cap_rdc": (["dc_code", "rdc_code", "dc_name", "rdc_name", "lead_time_rdc", "inventory_cap_value_rdc"],
                          ["dc_code", "rdc_code"]),
    "article_replacement": (["article_code", "article_replace_code", "replace_start", "replace_end",
                             "replace_active_flag"], ["article_code"]),
    "forecast_adjust": (["cat_mch2_code", "brand", "forecast_month", "forecast_value_adjust"],
                        ["cat_mch2_code", "brand", "forecast_month"]),
    "mos_criteria_fc": (["franchise_code", "class_a", "class_b", "class_c", "criteria_active_flag"], ["franchise_code"]),
    "sales_target": (["cat_mch3_code", "start_of_month", "sales_target_value"], ["cat_mch3_code", "start_of_month"]),
    "class_criteria": (["class_a", "class_b", "class_c"], []),
    "service_level": (["class_a", "class_b", "class_c"], []),
}
# Levels of the nested lead time and cap request: columns and key per level.
NESTED_LEVELS = [
    (["dc_code", "dc_name", "data_merge"], ["dc_code"]),
    (["rdc_code", "rdc_name", "lead_time_rdc", "inventory_cap_value_rdc", "data_merge"], ["rdc_code"]),
    (["franchise_code", "franchise_name", "lead_time_fc", "inventory_cap_value_fc"], ["franchise_code"]),
]
NESTED_TARGET = "lead_time_cap"
# Words that mark statement text smuggled into a value.
STATEMENT_WORDS = ["select ", "drop ", "delete ", "insert "]
# Beginnings of the names of number columns.
NUMBER_NAMES = ("lead_time", "inventory_cap_value", "class_", "forecast_value", "sales_target_value")


# --------------------------------------------------------------------------- validation

def _level_objects(payloads: DataFrame) -> DataFrame:
    """Every object of every body with its level, for the per-object rules."""
    base = payloads.select("payload_id", "target", "action", F.col("body"))
    lvl1 = base.select("payload_id", "target", "action", F.lit(1).alias("level"),
                       F.explode(json_objects(F.col("body"))).alias("obj"))
    nested = lvl1.filter(F.col("target") == NESTED_TARGET)
    lvl2 = nested.select("payload_id", "target", "action", F.lit(2).alias("level"),
                         F.explode(json_objects(F.get_json_object("obj", "$.data_merge"))).alias("obj"))
    lvl3 = lvl2.select("payload_id", "target", "action", F.lit(3).alias("level"),
                       F.explode(json_objects(F.get_json_object("obj", "$.data_merge"))).alias("obj"))
    return lvl1.unionByName(lvl2).unionByName(lvl3)


def _declared(target: F.Column, level: F.Column) -> tuple[F.Column, F.Column]:
    """Declared names and key names of (target, level) as array columns."""
    names, keys = F.lit(None).cast("array<string>"), F.lit(None).cast("array<string>")
    n_expr, k_expr = None, None
    for t, (cols, ks) in TARGET_COLUMNS.items():
        cond = (target == t) & (level == 1)
        n_expr = (n_expr.when(cond, F.array(*map(F.lit, cols))) if n_expr is not None
                  else F.when(cond, F.array(*map(F.lit, cols))))
        k_expr = k_expr.when(cond, F.array(*map(F.lit, ks))) if k_expr is not None else F.when(
            cond, F.array(*map(F.lit, ks)) if ks else F.array().cast("array<string>"))
    for i, (cols, ks) in enumerate(NESTED_LEVELS, start=1):
        cond = (target == NESTED_TARGET) & (level == i)
        n_expr = n_expr.when(cond, F.array(*map(F.lit, cols)))
        k_expr = k_expr.when(cond, F.array(*map(F.lit, ks)))
    return n_expr.otherwise(names), k_expr.otherwise(keys)


def validate_payloads(payloads: DataFrame) -> DataFrame:
    """One row per request: accepted, or the first failed rule as reason."""
    objs = _level_objects(payloads).withColumn("names", F.json_object_keys("obj"))
    declared, keys = _declared(F.col("target"), F.col("level"))
    objs = objs.withColumn("_decl", declared).withColumn("_keys", keys)
    key_names = sorted({k for _, ks in TARGET_COLUMNS.values() for k in ks} | {k for _, ks in NESTED_LEVELS for k in ks})
    missing_key = C.any_of([F.array_contains("_keys", k) & C.is_blank(F.get_json_object(F.col("obj"), f"$.{k}"))
                            for k in key_names])
    per_obj = objs.select(
        "payload_id", "action",
        (F.size("names") != F.size(F.array_distinct("names"))).alias("dup"),
        (F.col("_decl").isNull() | (F.size(F.array_except("names", F.coalesce("_decl", F.array()))) > 0)).alias("unknown"),
        F.coalesce(missing_key, F.lit(False)).alias("missing"),
        F.when(F.col("level") == 1, F.array_join(F.array_sort("names"), ",")).alias("nameset"),
    )
    flags = per_obj.groupBy("payload_id").agg(
        F.max(F.col("dup").cast("int")).alias("dup"),
        F.max(F.col("unknown").cast("int")).alias("unknown"),
        F.max(F.col("missing").cast("int")).alias("missing"),
        F.countDistinct("nameset").alias("namesets"))
    p = payloads.select("payload_id", "target", "action", "body").join(flags, on="payload_id", how="left")
    bad_json = F.get_json_object("body", "$").isNull() | json_objects(F.col("body")).isNull()
    statement = C.contains_any_ci(F.col("body"), STATEMENT_WORDS)
    reason = (F.when(bad_json, "bad_json")
              .when(F.col("dup") == 1, "duplicate_name")
              .when(statement, "statement_text")
              .when(F.col("unknown") == 1, "unknown_column")
              .when(F.col("missing") == 1, "missing_key")
              .when((F.col("action") == "update") & (F.col("namesets") > 1), "mixed_columns"))
    return p.select("payload_id", "target", reason.isNull().alias("accepted"), reason.alias("reason"))


def accepted_payloads(payloads: DataFrame) -> DataFrame:
    ok = validate_payloads(payloads).filter("accepted").select("payload_id")
    return payloads.join(ok, on="payload_id", how="left_semi")


# --------------------------------------------------------------------------- typed rows

RDC_ITEM_SCHEMA = ("dc_code string, dc_name string, rdc_code string, rdc_name string, lead_time_rdc smallint, "
                   "inventory_cap_value_rdc decimal(24,8)")


def flat_rdc_rows(accepted: DataFrame, action: str = "insert") -> DataFrame:
    p = accepted.filter((F.col("target") == "lead_time_cap_rdc") & (F.col("action") == action))
    items = payload_items(p, RDC_ITEM_SCHEMA)
    return items.select(
        "payload_id", C.blank_to_null("dc_code").alias("dc_code"), C.blank_to_null("dc_name").alias("dc_name"),
        C.blank_to_null("rdc_code").alias("rdc_code"), C.blank_to_null("rdc_name").alias("rdc_name"),
        "lead_time_rdc", "inventory_cap_value_rdc", F.col("batch_time").alias("update_date"),
        "received_at", "item_pos")


def nested_rows(accepted: DataFrame) -> DataFrame:
    n = nested_items(accepted.filter(F.col("target") == NESTED_TARGET))
    texts = ["dc_code", "dc_name", "rdc_code", "rdc_name", "franchise_code", "franchise_name"]
    cols = {c: C.blank_to_null(c).alias(c) for c in texts}
    return n.select(
        "payload_id", cols["dc_code"], cols["dc_name"], cols["rdc_code"], cols["rdc_name"],
        "lead_time_rdc", "inventory_cap_value_rdc", cols["franchise_code"], cols["franchise_name"],
        "lead_time_fc", "inventory_cap_value_fc", F.col("batch_time").alias("update_date"))


# --------------------------------------------------------------------------- ordered application

def _position(*levels: str) -> F.Column:
    """Place of an item in its body, level by level, comparable across items of any depth."""
    places = [F.col(p).cast("int") for p in levels] + [F.lit(0)] * (3 - len(levels))
    return F.struct(*[p.alias(f"p{k}") for k, p in enumerate(places, start=1)]).alias("item_pos")


def _value(name: str) -> F.Column:
    """An item's value for comparing: numbers by their value, blank text as absent."""
    text = C.blank_to_null(name)
    if name.startswith(NUMBER_NAMES):
        text = F.coalesce(text.try_cast("decimal(38,8)").cast("string"), text)
    return text.alias(name)


def _keyed_items(accepted: DataFrame) -> DataFrame:
    """Items of accepted insert requests of keyed targets: key text, value text, order."""
    p = accepted.filter(F.col("action") == "insert")
    flat_parts = []
    for target, (cols, keys) in TARGET_COLUMNS.items():
        if not keys:
            continue
        schema = ", ".join(f"{c} string" for c in cols)
        it = payload_items(p.filter(F.col("target") == target), schema)
        flat_parts.append(it.select(
            "payload_id", "target", "received_at", "batch_time", _position("item_pos"),
            F.to_json(F.struct(*[F.trim(c).alias(c) for c in keys])).alias("key"),
            F.to_json(F.struct(*[_value(c) for c in cols if c not in keys])).alias("vals")))
    n = nested_items(p.filter(F.col("target") == NESTED_TARGET))
    flat_parts.append(n.select(
        "payload_id", "target", "received_at", "batch_time",
        _position("p1", "p2", "p3"),
        F.to_json(F.struct(F.trim("franchise_code").alias("franchise_code"))).alias("key"),
        F.to_json(F.struct(*[_value(c) for c in ["dc_code", "dc_name", "rdc_code", "rdc_name",
                                                           "lead_time_rdc", "inventory_cap_value_rdc",
                                                           "franchise_name", "lead_time_fc",
                                                           "inventory_cap_value_fc"]])).alias("vals")))
    out = flat_parts[0]
    for part in flat_parts[1:]:
        out = out.unionByName(part)
    return out


APPLY_SCHEMA = "payload_id long, target string, applied int"


def _apply_in_order(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sequential pass over items sorted by (target, key, received_at, payload_id, item_pos).

    State is the stored (values, batch time) of the current key only, so a
    key with many items streams through without being held in memory.
    """
    cur_key, vals, ts = None, None, None
    for pdf in batches:
        applied = []
        for row in pdf.itertuples(index=False):
            k = (row.target, row.key)
            if k != cur_key:
                cur_key, vals, ts = k, None, None
            ok = 0
            if row.last_in_payload:
                if vals is None:
                    ok = 1
                elif row.vals != vals and row.batch_time >= ts:
                    ok = 1
                if ok:
                    vals, ts = row.vals, row.batch_time
            applied.append(ok)
        yield pd.DataFrame({"payload_id": pdf["payload_id"], "target": pdf["target"], "applied": applied})


def ingest_counts(accepted: DataFrame) -> DataFrame:
    """Rows given, applied and failed per request when applied in arrival order.

    Accepted insert requests of keyed targets without any item count zero rows.
    """
    items = _keyed_items(accepted)
    last = items.groupBy("payload_id", "target", "key").agg(F.max("item_pos").alias("_last"))
    items = items.join(last, on=["payload_id", "target", "key"], how="inner").withColumn(
        "last_in_payload", F.col("item_pos") == F.col("_last")).drop("_last")
    ship_package(accepted.sparkSession)
    ordered = (items.repartition("target", "key")
               .sortWithinPartitions("target", "key", "received_at", "payload_id", "item_pos"))
    applied = ordered.select("payload_id", "target", "key", "vals", "batch_time", "last_in_payload").mapInPandas(
        _apply_in_order, APPLY_SCHEMA)
    counts = applied.groupBy("payload_id", "target").agg(
        F.count(F.lit(1)).alias("rows_given"), F.sum("applied").cast("bigint").alias("rows_applied"))
    keyed = [target for target, (_, keys) in TARGET_COLUMNS.items() if keys] + [NESTED_TARGET]
    requests = accepted.filter((F.col("action") == "insert") & F.col("target").isin(keyed)).select("payload_id", "target")
    counts = requests.join(counts, on=["payload_id", "target"], how="left").fillna(0, ["rows_given", "rows_applied"])
    return counts.select("payload_id", "target", "rows_given", "rows_applied",
                         (F.col("rows_given") - F.col("rows_applied")).alias("rows_failed"))


def update_rdc_by_key(tier_caps: DataFrame, accepted: DataFrame) -> DataFrame:
    """Apply update requests to regional lead times and caps, supplied columns only.

    The final value of a column is the one supplied last (arrival order,
    then item order); ``changed`` tells whether any update altered a value
    on the way.
    """
    start = tier_caps.filter(F.lower(F.trim("tier")) == "rdc").select(
        F.trim("dc_code").alias("dc_code"), F.trim("rdc_code").alias("rdc_code"),
        F.col("lead_time").cast("smallint").alias("lead_time"),
        F.col("inventory_cap_value").cast(C.AMOUNT).alias("inventory_cap_value"), "update_date")
    start = pick_latest(start, ["dc_code", "rdc_code"], ["update_date"]).drop("update_date")
    p = accepted.filter((F.col("target") == "lead_time_cap_rdc") & (F.col("action") == "update"))
    items = p.select("payload_id", "received_at", F.posexplode(json_objects(F.col("body"))).alias("pos", "obj"))
    order = F.struct("received_at", "payload_id", "pos")
    upd = items.select(
        F.trim(F.get_json_object("obj", "$.dc_code")).alias("dc_code"),
        F.trim(F.get_json_object("obj", "$.rdc_code")).alias("rdc_code"), order.alias("ord"),
        F.get_json_object("obj", "$.lead_time_rdc").alias("lt"),
        F.get_json_object("obj", "$.inventory_cap_value_rdc").alias("cap"))
    upd = upd.join(start.select("dc_code", "rdc_code"), on=["dc_code", "rdc_code"], how="left_semi")
    out = start
    changes = []
    for src, dst, dtype in [("lt", "lead_time", "smallint"), ("cap", "inventory_cap_value", C.AMOUNT)]:
        u = upd.filter(F.col(src).isNotNull()).select("dc_code", "rdc_code", "ord",
                                                      F.trim(F.col(src)).try_cast(dtype).alias("v"))
        w = Window.partitionBy("dc_code", "rdc_code").orderBy("ord")
        seq = u.join(start.select("dc_code", "rdc_code", F.col(dst).alias("s")), on=["dc_code", "rdc_code"])
        seq = seq.withColumn("prev", F.coalesce(F.lag("v").over(w), F.col("s")))
        per_key = seq.groupBy("dc_code", "rdc_code").agg(
            F.max_by("v", "ord").alias(f"_{dst}"),
            F.max((~F.col("v").eqNullSafe(F.col("prev"))).cast("int")).alias(f"_ch_{dst}"))
        out = out.join(per_key, on=["dc_code", "rdc_code"], how="left").withColumn(
            dst, F.when(F.col(f"_ch_{dst}").isNotNull(), F.col(f"_{dst}")).otherwise(F.col(dst)))
        changes.append(F.coalesce(F.col(f"_ch_{dst}"), F.lit(0)) == 1)
    return out.select("dc_code", "rdc_code", F.col("lead_time").cast("smallint"),
                      F.col("inventory_cap_value").cast(C.AMOUNT), (changes[0] | changes[1]).alias("changed"))


def late_batches(accepted: DataFrame) -> DataFrame:
    """Requests whose batch time is older than a batch already taken for the same target.

    A late request never raises the running maximum, so "newest batch of
    earlier accepted requests" equals the running maximum over all earlier
    requests of the target. It is taken over days first and then within
    each day, so no task holds all requests of a target.
    """
    p = accepted.select("payload_id", "target", "received_at",
                        batch_time(F.col("update_date"), F.col("received_at")).alias("batch_time"))
    p = p.withColumn("_day", F.to_date("received_at"))
    earlier_days = Window.partitionBy("target").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = p.groupBy("target", "_day").agg(F.max("batch_time").alias("_newest"))
    days = days.select("target", "_day", F.max("_newest").over(earlier_days).alias("_before_day"))
    same_day = Window.partitionBy("target", "_day").orderBy("received_at", "payload_id").rowsBetween(Window.unboundedPreceding, -1)
    p = p.join(days, ["target", "_day"]).withColumn("newest_before", F.greatest("_before_day", F.max("batch_time").over(same_day)))
    return p.filter(F.col("batch_time") < F.col("newest_before")).select(
        "payload_id", "target", "batch_time", "newest_before")


# --------------------------------------------------------------------------- inputs from requests

def replacement_settings(accepted: DataFrame, master: DataFrame) -> DataFrame:
    """Newest replacement setting per article of the master."""
    items = payload_items(accepted.filter(F.col("target") == "article_replacement"),
                          "article_code string, article_replace_code string, replace_start string, "
                          "replace_end string, replace_active_flag string")
    items = items.withColumn("article_code", F.trim("article_code"))
    newest = items.groupBy("article_code").agg(F.max_by(F.struct(*items.columns), F.struct(
        "received_at", "payload_id", "item_pos")).alias("r")).select("r.*")
    active = F.upper(F.trim("replace_active_flag")) == "Y"
    rows = newest.select(
        "article_code",
        F.when(active, F.trim("article_replace_code")).otherwise(F.col("article_code")).alias("article_replace_code"),
        F.when(active, F.coalesce(C.parse_date("replace_start"), F.lit(C.OPEN_START).cast("date"))).alias("replace_start"),
        F.when(active, F.coalesce(C.parse_date("replace_end"), F.lit(C.OPEN_END).cast("date"))).alias("replace_end"))
    return rows.join(master.select("article_code"), on="article_code", how="left_semi")


def class_criteria(payloads: DataFrame) -> DataFrame:
    """Newest valid class threshold request as the converted criteria version.

    The version is the number of threshold requests received up to the
    chosen one: one aggregate for the choice, one filtered count for the
    version, with no ordering window over the whole input.
    """
    p = payloads.filter(F.col("target") == "class_criteria")
    obj = F.trim("body")
    vals = [F.get_json_object(obj, f"$.{k}").try_cast("decimal(24,8)").alias(k) for k in ("class_a", "class_b", "class_c")]
    c = p.filter(obj.startswith("{")).select("payload_id", "received_at", *vals)
    ok = c.filter((F.col("class_a") >= 0) & (F.col("class_a") <= F.col("class_b"))
                  & (F.col("class_b") <= F.col("class_c")) & (F.col("class_c") <= 1))
    best = ok.groupBy().agg(F.max_by(F.struct("class_a", "class_b", "class_c", "received_at", "payload_id"),
                                     F.struct("received_at", "payload_id")).alias("r")).filter(F.col("r").isNotNull())
    upto = p.select("received_at", "payload_id").crossJoin(F.broadcast(best)).filter(
        F.struct("received_at", "payload_id") <= F.struct("r.received_at", "r.payload_id"))
    version = upto.groupBy("r").agg(F.count(F.lit(1)).cast("int").alias("class_version"))
    return version.select("r.class_a", "r.class_b", "r.class_c", "class_version",
                          F.lit("Y").alias("class_convert_flag"))


DEFAULT_SERVICE_LEVELS = {"A": 0.95, "B": 0.90, "C": 0.85}


def service_levels(spark: SparkSession, payloads: DataFrame, digits: int = 5) -> DataFrame:
    """Newest valid service-level fractions per class with their normal safety factors."""
    obj = F.trim("body")
    p = payloads.filter((F.col("target") == "service_level") & obj.startswith("{")).select(
        "payload_id", "received_at",
        *[F.get_json_object(obj, f"$.{k}").try_cast("double").alias(k) for k in ("class_a", "class_b", "class_c")])
    ok = p.filter(C.all_of([(F.col(k) > 0) & (F.col(k) < 1) for k in ("class_a", "class_b", "class_c")]))
    best = ok.groupBy().agg(F.max_by(F.struct("class_a", "class_b", "class_c"), F.struct("received_at", "payload_id")).alias("r"))
    default = spark.createDataFrame([tuple(DEFAULT_SERVICE_LEVELS.values())], "class_a double, class_b double, class_c double")
    chosen = best.crossJoin(default.select(*[F.col(k).alias(f"d_{k}") for k in ("class_a", "class_b", "class_c")]))
    rows = chosen.select(F.explode(F.array(*[
        F.struct(F.lit(letter).alias("product_class"),
                 F.coalesce(F.col(f"r.class_{letter.lower()}"), F.col(f"d_class_{letter.lower()}")).alias("service_level"))
        for letter in ("A", "B", "C")])).alias("x")).select("x.*")
    return rows.withColumn("z", F.round(normal_quantile("service_level"), digits))


def months_of_supply(accepted: DataFrame) -> DataFrame:
    """Active months-of-supply criteria per shop and class (newest request per shop)."""
    items = payload_items(accepted.filter(F.col("target") == "mos_criteria_fc"),
                          "franchise_code string, class_a double, class_b double, class_c double, criteria_active_flag string")
    items = items.withColumn("franchise_code", F.trim("franchise_code"))
    newest = items.groupBy("franchise_code").agg(F.max_by(F.struct(*items.columns), F.struct(
        "received_at", "payload_id", "item_pos")).alias("r")).select("r.*")
    active = newest.filter(F.upper(F.trim("criteria_active_flag")) == "Y")
    return active.select("franchise_code", F.explode(F.array(*[
        F.struct(F.lit(letter).alias("product_class"), F.col(f"class_{letter.lower()}").alias("mos"))
        for letter in ("A", "B", "C")])).alias("x")).select("franchise_code", "x.*")


# --------------------------------------------------------------------------- queries over a table folder

def payload_validation_quarantine(spark: SparkSession, base: str) -> DataFrame:
    return validate_payloads(Tables(spark, base).payloads)


def ingest_payload_flat(spark: SparkSession, base: str) -> DataFrame:
    rows = flat_rdc_rows(accepted_payloads(Tables(spark, base).payloads))
    return rows.select("payload_id", "dc_code", "dc_name", "rdc_code", "rdc_name", "lead_time_rdc",
                       "inventory_cap_value_rdc", "update_date")


def ingest_payload_nested(spark: SparkSession, base: str) -> DataFrame:
    return nested_rows(accepted_payloads(Tables(spark, base).payloads))


def ingest_with_counts(spark: SparkSession, base: str) -> DataFrame:
    return ingest_counts(accepted_payloads(Tables(spark, base).payloads))


def ingest_update_by_key(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return update_rdc_by_key(t.tier_caps, accepted_payloads(t.payloads))


def late_batch_rejection(spark: SparkSession, base: str) -> DataFrame:
    return late_batches(accepted_payloads(Tables(spark, base).payloads))


def replacement_to_article_master(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return replacement_settings(accepted_payloads(t.payloads), article_master(t.article_extract))


def class_criteria_versioning(spark: SparkSession, base: str) -> DataFrame:
    return class_criteria(Tables(spark, base).payloads)


def service_level_z(spark: SparkSession, base: str) -> DataFrame:
    return service_levels(spark, Tables(spark, base).payloads)

