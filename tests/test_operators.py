"""Laws and brute-force checks of the operators, on small rows built here and on the sample tables."""

from __future__ import annotations

import datetime as dt
import itertools
import json
import re
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from shelfplan.operators.latest import latest_rows, pick_first, pick_latest
from shelfplan.plans import admin as A
from shelfplan.plans import forecast as FC
from shelfplan.plans import ingest as I
from shelfplan.plans import replenish as R
from shelfplan.plans import reports as RP
from shelfplan.plans import sales as S
from shelfplan.plans import targets as T
from shelfplan.plans.masters import article_master
from shelfplan.sources.tables import Tables


def rows(df):
    return sorted(tuple(r) for r in df.collect())


# --------------------------------------------------------------------------- merges

def _tables(spark):
    target = spark.createDataFrame(
        [("a", 1, "x", dt.date(2024, 1, 1)), ("b", 2, None, dt.date(2024, 1, 1)), ("c", 3, "z", dt.date(2024, 3, 1))],
        "k string, v int, t string, update_date date")
    source = spark.createDataFrame(
        [("a", 1, "", dt.date(2024, 2, 1)), ("b", 5, None, dt.date(2024, 2, 1)), ("c", 9, "z", dt.date(2024, 2, 1)),
         ("d", 4, "w", dt.date(2024, 2, 1))],
        "k string, v int, t string, update_date date")
    return target, source


def test_latest_keeps_ties_and_pick_first_orders(spark):
    df = spark.createDataFrame([("a", 1, 1, "p"), ("a", 2, None, "q"), ("a", 2, None, "r"), ("b", None, 5, "s")],
                               "k string, x int, y int, v string")
    assert sorted(r.v for r in latest_rows(df, ["k"], ["x", "y"]).collect()) == ["q", "r", "s"]
    assert {r.k: r.v for r in pick_latest(df, ["k"], ["x", "y"]).collect()} == {"a": "r", "b": "s"}
    first = pick_first(df, ["k"], [F.col("x").isNull(), -F.col("x"), F.col("v")])
    assert {r.k: r.v for r in first.collect()} == {"a": "q", "b": "s"}


# --------------------------------------------------------------------------- targets and allocation

def test_target_replay_matches_brute_force(spark, sf001):
    targets = Tables(spark, sf001).sales_targets
    got = {(r.cat_mch3_code, r.start_of_month): (r.current_target, r.previous_target, r.update_date)
           for r in T.current_previous(targets, "mch3", "cat_mch3_code").collect()}
    pdf = targets.filter("target_level = 'mch3'").toPandas()
    pdf["code"] = pdf["code"].str.strip(" ")
    want = {}
    for (code, month), g in pdf.groupby(["code", "start_of_month"]):
        cur = prev = None
        last = None
        for ts, b in sorted(g.groupby("update_date"), key=lambda x: x[0]):
            v = b["sales_target_value"].dropna()
            v = max(v) if len(v) else None
            prev = cur
            if v is not None and v != 0:
                cur = v
            last = ts
        want[(code, month)] = (cur, prev, last)
    assert set(got) == set(want)
    for k, (c, p, ts) in want.items():
        gc, gp, gts = got[k]
        assert (gc is None and c is None) or abs(float(gc) - float(c)) < 1e-6
        assert (gp is None and p is None) or abs(float(gp) - float(p)) < 1e-6
        assert pd.Timestamp(gts) == pd.Timestamp(ts)


def test_allocations_sum_to_targets(spark, sf001):
    ti = T.TargetInputs(spark, sf001)
    alloc = T.article_target_from_category(spark, sf001)
    cats = ti.master.select("article_code", "cat_mch3_code")
    sums = (alloc.join(cats, on="article_code").groupBy("cat_mch3_code", "start_of_month")
            .agg(F.sum("sales_target_value").alias("s")))
    tgt = ti.category().select("cat_mch3_code", "start_of_month", F.col("current_target").cast("double").alias("t"))
    j = sums.join(tgt, on=["cat_mch3_code", "start_of_month"]).collect()
    assert j
    for r in j:
        assert abs(r.s - r.t) <= 1e-6 * max(1.0, abs(r.t))


def test_category_shop_split_sums_to_category(spark, sf001):
    cs = T.category_shop_target_query(spark, sf001)
    sums = cs.groupBy("cat_mch3_code", "start_of_month").agg(F.sum("sales_target_value").alias("s"))
    cat = T.category_target_current_previous(spark, sf001).select(
        "cat_mch3_code", "start_of_month", F.col("current_target").cast("double").alias("t"))
    for r in sums.join(cat, on=["cat_mch3_code", "start_of_month"]).filter("t is not null").collect():
        assert abs(r.s - r.t) <= 1e-6 * max(1.0, abs(r.t))


# --------------------------------------------------------------------------- forecast

def test_constant_series_forecasts_the_constant(spark):
    months = pd.date_range("2022-01-01", periods=20, freq="MS").date
    pdf = pd.DataFrame({"cat_mch3_code": "Z", "start_of_month": months, "y": 1234.5})
    series = spark.createDataFrame(pdf, "cat_mch3_code string, start_of_month date, y double")
    out = FC.category_forecast(series).collect()
    assert len(out) == 12
    assert all(abs(r.forecast_value - 1234.5) <= 0.01 * 1234.5 for r in out)
    assert min(r.forecast_month for r in out) == dt.date(2023, 9, 1)


def test_short_series_gives_no_forecast(spark):
    months = pd.date_range("2024-01-01", periods=8, freq="MS").date
    pdf = pd.DataFrame({"cat_mch3_code": "Q", "start_of_month": months, "y": np.arange(8.0)})
    series = spark.createDataFrame(pdf, "cat_mch3_code string, start_of_month date, y double")
    assert FC.category_forecast(series).count() == 0


def test_forecast_allocation_sums_to_forecast(spark, sf001):
    fi = FC.ForecastInputs(spark, sf001)
    cats = fi.master.select("article_code", "cat_mch3_code")
    sums = fi.article().join(cats, on="article_code").groupBy("cat_mch3_code", "forecast_month").agg(
        F.sum("forecast_value").alias("s"))
    j = sums.join(fi.category(), on=["cat_mch3_code", "forecast_month"]).collect()
    assert j
    for r in j:
        assert abs(r.s - r.forecast_value) <= 1e-6 * max(1.0, r.forecast_value)


# --------------------------------------------------------------------------- classes and min/max

def test_abc_brute_force(spark):
    data = [("s1", "g", "a1", 50.0), ("s1", "g", "a2", 30.0), ("s1", "g", "a3", 30.0), ("s1", "g", "a4", 0.0),
            ("s1", "h", "a5", 0.0), ("s2", "g", "a1", 10.0)]
    df = spark.createDataFrame([(s, g, a, v, v, v) for s, g, a, v in data],
                               "franchise_code string, group_key string, article_code string, value double, qty double, orders double")
    got = {(r.franchise_code, r.article_code): r.class_by_value for r in R.abc_classes(df, "fc").collect()}
    want = {}
    for (s, g) in {(s, g) for s, g, _, _ in data}:
        items = [(a, v) for s2, g2, a, v in data if (s2, g2) == (s, g)]
        tot = sum(v for _, v in items)
        cum = {a: (sum(w for _, w in items if w >= v) / tot if tot else 1.0) for a, v in items}
        order = sorted(items, key=lambda x: (cum[x[0]], x[0]))
        prev = 0.0
        for a, _ in order:
            want[(s, a)] = "A" if prev <= 0.5 else ("B" if prev <= 0.8 else "C")
            prev = cum[a]
    assert got == want


def test_classes_follow_the_cumulative_share_row_by_row(spark):
    import random
    chance = random.Random(8)
    rows = []
    for group in range(40):
        # Made-up amounts with many ties and zeros; some groups have no sales at all.
        scale = chance.choice([0, 1, 3, 1000])
        rows += [(chance.choice([None, "S"]) if group % 9 == 0 else "S", f"G{group}", f"{article:03}", *[chance.randint(0, 9) * scale for _ in range(3)])
                 for article in range(chance.randint(1, 60))]
    df = spark.createDataFrame(rows, "franchise_code string, group_key string, article_code string, value int, qty int, orders int")
    got = {(r.franchise_code, r.group_key, r.article_code): (r.class_by_value, r.class_by_qty, r.class_by_order)
           for r in R.abc_classes(df, "fc").collect()}
    want = {}
    for measure in range(3):
        for part in {r[:2] for r in rows}:
            amounts = {r[2]: r[3 + measure] for r in rows if r[:2] == part}
            total, before = sum(amounts.values()), 0.0
            share = {k: sum(v for v in amounts.values() if v >= own) / total if total else 1.0 for k, own in amounts.items()}
            for article in sorted(share, key=lambda k: (share[k], k)):
                want.setdefault((*part, article), []).append("A" if before <= 0.5 else "B" if before <= 0.8 else "C")
                before = share[article]
    assert got == {k: tuple(v) for k, v in want.items()} and len(got) == len(rows)


def test_min_max_order(spark, sf001):
    mm = R.min_max_fc(spark, sf001).collect()
    assert mm
    for r in mm:
        if r.safety_stock is not None:
            assert r.safety_stock <= r.min_qty <= r.max_qty


# --------------------------------------------------------------------------- ingest

def _payloads(spark, items):
    return spark.createDataFrame(items, "payload_id long, target string, action string, received_at timestamp_ntz, "
                                        "update_date string, body string")


def test_validation_rules(spark):
    t0 = dt.datetime(2024, 1, 1)
    # Made-up request bodies for the test, one per rule.
    reqs = [
        (1, "sales_target", "insert", t0, None, "not json"),
        (2, "sales_target", "insert", t0, None, '[{"cat_mch3_code": "A", "cat_mch3_code": "B", "start_of_month": "2024-01-01"}]'),
        (3, "sales_target", "insert", t0, None, '[{"cat_mch3_code": "A", "start_of_month": "2024-01-01", "sales_target_value": "drop table"}]'),
        (4, "sales_target", "insert", t0, None, '[{"cat_mch3_code": "A", "start_of_month": "2024-01-01", "colour": 1}]'),
        (5, "sales_target", "insert", t0, None, '[{"cat_mch3_code": " ", "start_of_month": "2024-01-01"}]'),
        (6, "sales_target", "update", t0, None, '[{"cat_mch3_code": "A", "start_of_month": "2024-01-01"}, '
                                               '{"cat_mch3_code": "A", "start_of_month": "2024-02-01", "sales_target_value": 1}]'),
        (7, "sales_target", "insert", t0, None, '{"cat_mch3_code": "A", "start_of_month": "2024-01-01", "sales_target_value": 0}'),
        (8, "lead_time_cap", "insert", t0, None, '[{"dc_code": "D1", "data_merge": {"rdc_code": "R1", "data_merge": {"franchise_code": ""}}}]'),
    ]
    got = {r.payload_id: r.reason for r in I.validate_payloads(_payloads(spark, reqs)).collect()}
    assert got == {1: "bad_json", 2: "duplicate_name", 3: "statement_text", 4: "unknown_column", 5: "missing_key",
                   6: "mixed_columns", 7: None, 8: "missing_key"}


def test_nested_object_child_equals_list_child(spark):
    t0 = dt.datetime(2024, 1, 1)
    # Made-up nested lead time bodies: one with object children, one with one-element lists.
    shop = {"franchise_code": "F1", "franchise_name": " Shop ", "lead_time_fc": 3, "inventory_cap_value_fc": 10.5}
    obj = [{"dc_code": "D1", "dc_name": "C", "data_merge": {"rdc_code": "R1", "rdc_name": "", "lead_time_rdc": 0,
                                                            "inventory_cap_value_rdc": 2, "data_merge": shop}},
           {"dc_code": "D2", "dc_name": "E", "data_merge": []}]
    lst = [{"dc_code": "D1", "dc_name": "C", "data_merge": [{"rdc_code": "R1", "rdc_name": "", "lead_time_rdc": 0,
                                                             "inventory_cap_value_rdc": 2, "data_merge": [shop]}]},
           {"dc_code": "D2", "dc_name": "E", "data_merge": []}]
    a = I.nested_rows(_payloads(spark, [(1, "lead_time_cap", "insert", t0, None, json.dumps(obj))])).drop("payload_id")
    b = I.nested_rows(_payloads(spark, [(2, "lead_time_cap", "insert", t0, None, json.dumps(lst))])).drop("payload_id")
    assert rows(a) == rows(b)
    r = a.collect()[0]
    assert (r.franchise_name, r.rdc_name, r.lead_time_rdc) == ("Shop", None, 0)


def _brute_counts(items: pd.DataFrame) -> dict:
    items = items.sort_values(["received_at", "payload_id", "item_pos"])
    last_pos = items.groupby(["payload_id", "target", "key"])["item_pos"].transform("max")
    items = items.assign(last=items["item_pos"] == last_pos)
    store, out = {}, {}
    for r in items.itertuples():
        ok = 0
        k = (r.target, r.key)
        if r.last:
            if k not in store or (r.vals != store[k][0] and r.batch_time >= store[k][1]):
                store[k] = (r.vals, r.batch_time)
                ok = 1
        g, a = out.get(r.payload_id, (0, 0))
        out[r.payload_id] = (g + 1, a + ok)
    return out


def test_ingest_counts_match_sequential_replay(spark, sf001):
    acc = I.accepted_payloads(Tables(spark, sf001).payloads)
    place = "format_string('%09d %09d %09d', item_pos.p1, item_pos.p2, item_pos.p3)"
    items = I._keyed_items(acc).withColumn("item_pos", F.expr(place)).toPandas()
    want = _brute_counts(items)
    got = {r.payload_id: (r.rows_given, r.rows_applied) for r in I.ingest_counts(acc).collect()}
    assert got == want


def _requests(spark, bodies):
    """Made-up accepted insert requests (target, body), received one second apart."""
    rows = [(i, target, "insert", dt.datetime(2024, 1, 1, 0, 0, i), None, json.dumps(body)) for i, (target, body) in enumerate(bodies)]
    return spark.createDataFrame(rows, "payload_id long, target string, action string, received_at timestamp_ntz, update_date string, body string")


def test_ingest_counts_of_large_nested_and_empty_requests(spark):
    shop = lambda k, cap=1: {"franchise_code": f"s{k}", "franchise_name": "n", "lead_time_fc": 1, "inventory_cap_value_fc": cap}
    hub = lambda shops, k=0: {"dc_code": f"d{k}", "dc_name": "n", "data_merge": [
        {"rdc_code": "r", "rdc_name": "n", "lead_time_rdc": 1, "inventory_cap_value_rdc": 1, "data_merge": shops}]}
    many_shops = [shop(k) for k in range(1001)] + [shop(0, 2)]
    target = [{"cat_mch3_code": "A", "start_of_month": "2024-01-01", "sales_target_value": v} for v in (5, 5.0)]
    acc = _requests(spark, [("lead_time_cap", [hub(many_shops)]), ("lead_time_cap", [hub([shop(5000 + k)], k) for k in range(2200)]),
                            ("sales_target", []), ("sales_target", target[:1]), ("sales_target", target[1:])])
    got = {r.payload_id: (r.rows_given, r.rows_applied, r.rows_failed) for r in I.ingest_counts(acc).collect()}
    assert got == {0: (1002, 1001, 1), 1: (2200, 2200, 0), 2: (0, 0, 0), 3: (1, 1, 0), 4: (1, 0, 1)}


def test_report_of_a_shop_without_hierarchy_has_one_row(spark):
    schema = "article_code string, rdc_code string, start_of_month date"
    stored = spark.createDataFrame([("1", None, dt.date(2024, 1, 1), "A")], schema + ", current_product_class string")
    new = spark.createDataFrame([("1", None, dt.date(2024, 2, 1), "B"), ("2", None, dt.date(2024, 2, 1), "C")], schema + ", product_class string")
    got = {tuple(r) for r in R.current_vs_previous(stored, new, ["article_code", "rdc_code"], ["product_class"]).collect()}
    assert ("1", None, "B", "A", dt.date(2024, 2, 1)) in got and len(got) == 2


def test_mapping_takes_only_newer_changed_attributes(spark):
    day = lambda d: dt.date(2024, 1, d)
    mapping = spark.createDataFrame([(a, "s", "A", "X", day(9)) for a in "1234"], "article_code string, franchise_code string, cat_mch3_code string, brand string, last_sales_date date")
    old = spark.createDataFrame([(a, day(2)) for a in "1234"], "article_code string, update_date date")
    master = spark.createDataFrame([("1", "A", "Y", day(3)), ("2", "A", "X", day(3)), ("3", "B", "X", day(1))],
                                   "article_code string, cat_mch3_code string, brand string, update_date date")
    got = {r.article_code: (r.cat_mch3_code, r.brand, r.update_date) for r in RP.refresh_mapping(RP.refreshable_mapping(mapping, old), master).collect()}
    assert got == {"1": ("A", "Y", day(3)), "2": ("A", "X", day(2)), "3": ("A", "X", day(2)), "4": ("A", "X", day(2))}


def test_late_batches_match_replay(spark, sf001):
    acc = I.accepted_payloads(Tables(spark, sf001).payloads)
    pdf = acc.select("payload_id", "target", "received_at",
                     I.batch_time(F.col("update_date"), F.col("received_at")).alias("bt")).toPandas()
    want = set()
    for _, g in pdf.groupby("target"):
        newest = None
        for r in g.sort_values(["received_at", "payload_id"]).itertuples():
            if newest is not None and r.bt < newest:
                want.add(r.payload_id)
            else:
                newest = r.bt if newest is None else max(newest, r.bt)
    assert {r.payload_id for r in I.late_batches(acc).collect()} == want


# --------------------------------------------------------------------------- listings

def test_dense_ids_are_one_to_n(spark, sf001):
    out = RP.renumber_listing_ids(spark, sf001)
    ids = [r.listing_id for r in out.select("listing_id").collect()]
    assert sorted(ids) == list(range(1, len(ids) + 1))


def test_nightly_chain_writes_every_step(spark, sf0001):
    import tempfile

    from shelfplan.plans import chain
    from shelfplan.sources import snapshots
    out = tempfile.mkdtemp(prefix="chain-")
    log = chain.run_chain(spark, sf0001, out_dir=out).collect()
    assert [r.step for r in log] == [n for n, _ in chain.NIGHTLY_STEPS]
    assert all(r.status == "success" for r in log)
    for r in log:
        assert snapshots.read(spark, out, r.step).count() == r.rows_written
    residue = snapshots.read(spark, out, "order_residue")
    assert sorted(residue.collect()) == sorted(S.open_order_residue_query(spark, sf0001).select(*residue.columns).collect())
    before = snapshots.snapshot(spark, out).parts
    # The same inputs again change no row of the merged tables.
    again = {r.step: (r.status, r.rows_written) for r in chain.run_chain(spark, sf0001, out_dir=out).collect()}
    assert {again[name] for name in [*chain.MERGED_TABLES, "billing_to_orders"]} == {("success", 0)}
    after = snapshots.snapshot(spark, out).parts
    assert all(after[name] == before[name] for name in chain.MERGED_TABLES)


def test_sales_report_is_refreshed_where_sales_or_masters_changed(spark, sf0001):
    import tempfile

    from shelfplan.plans import chain
    from shelfplan.sources import snapshots
    out = tempfile.mkdtemp(prefix="report-")
    steps = [(n, build) for n, build in chain.NIGHTLY_STEPS if n in ("article_master", "franchise_master", "daily_sales", "report_sales")]
    first = chain.PlanningRun(spark, sf0001)
    master, shops, daily = first.master, first.replenish.shops, first.replenish.daily()
    months = sorted(r[0] for r in daily.select("start_of_month").distinct().collect())
    some = daily.orderBy("data_date", "article_code", "franchise_code").first()
    renamed = F.when(F.col("article_code") == some.article_code, "New name").otherwise(F.col("article_name"))
    dearer = F.when(F.col("start_of_month") == months[-1], F.col("actual_sales_value") + 1).otherwise(F.col("actual_sales_value"))

    def run(master, daily):
        """Stores the steps; returns the rows written to the report and the months whose files changed."""
        today = chain.PlanningRun(spark, sf0001)
        today.replenish.__dict__.setdefault("_memo", {}).update({("article_master", ()): master, ("shops", ()): shops, ("daily", ()): daily})
        before = snapshots.snapshot(spark, out).parts.get("report_sales", {})
        written = [chain.store_result(today, name, build(today), out) for name, build in steps][-1]
        after = snapshots.snapshot(spark, out).parts["report_sales"]
        wanted = RP.sales_week_month(daily, master, shops)
        assert sorted(map(str, snapshots.read(spark, out, "report_sales").collect())) == sorted(map(str, wanted.collect()))
        return written, {m for m in after if after[m] != before.get(m)}

    names = lambda some: {m.strftime("%Y-%m") for m in some}
    assert run(master, daily) == (RP.sales_week_month(daily, master, shops).count(), names(months))
    assert run(master, daily) == (0, set())
    daily = daily.withColumn("actual_sales_value", dearer.cast(daily.schema["actual_sales_value"].dataType))
    assert run(master, daily)[1] == names(months[-1:])
    sold_in = {r[0] for r in daily.filter(F.col("article_code") == some.article_code).select("start_of_month").distinct().collect()}
    assert run(master.withColumn("article_name", renamed), daily)[1] == names(sold_in)


def test_planner_overrides_stay_when_a_table_is_computed_again(spark):
    month = dt.date(2024, 6, 1)
    at = dt.datetime(2024, 6, 2)
    # Made-up overrides: an applied class with a newer pending one, an applied limit, another month.
    overrides = spark.createDataFrame(
        [("class", "fc", "a ", "D", "R", "S", month, 1, at, "b", None, None), ("class", "fc", "a", "D", "R", "S", month, -1, at, " c", None, None),
         ("min_max", "fc", "a", "D", "R", "S", month, 2, at, None, 1.2, -3.0), ("class", "fc", "b", "D", "R", "S", dt.date(2024, 5, 1), 1, at, "A", None, None)],
        "kind string, tier string, article_code string, dc_code string, rdc_code string, franchise_code string, start_of_month date, "
        "adjust_version int, update_date timestamp, manual_class string, manual_min double, manual_max double")
    table = spark.createDataFrame([("a", "D", "R", "S", month), ("b", "D", "R", "S", month)],
                                  "article_code string, dc_code string, rdc_code string, franchise_code string, start_of_month date")
    applied = R.versioned_overrides(overrides)
    assert sorted(r.adjust_version for r in applied.collect()) == [1, 1, 2, 2]
    for known in (overrides, applied):
        classes = {r.article_code: r.manual_class for r in R.with_overrides(table, known, "fc", "class").collect()}
        assert classes == {"a": "C", "b": None}
    limits = {r.article_code: (r.manual_min, r.manual_max) for r in R.with_overrides(table, applied, "fc", "min_max").collect()}
    assert limits == {"a": (2, None), "b": (None, None)}


def test_vendor_listing_shows_articles_that_cannot_be_sold_without_quantities(spark):
    vendors = spark.createDataFrame([("v", "a", 2.0, 1.0), ("w", "b", 3.0, 1.0)], "vendor_code string, article_code string, purchase_price double, discount_1 double")
    names = spark.createDataFrame([("v", "Vendor")], "vendor_code string, vendor_name string")
    master = spark.createDataFrame([("a", "A", "Standard", "Ready"), ("b", "B", "Standard", "Inactive")],
                                   "article_code string, article_name string, bss_item_flag string, bss_item_status string")
    for c in RP.LISTED_ATTRIBUTES[1:]:
        master = master.withColumn(c, F.lit("x"))
    got = {(r.channel_code, r.channel_name, r.article_name, r.active_flag, r.min_qty, r.max_qty) for r in RP.vendor_listing(vendors, names, master).collect()}
    assert got == {("v", "Vendor", "A", "Y", 0, 0), ("w", None, "B", "N", None, None)}


def test_runs_for_dates_equal_one_full_run(spark, sf0001):
    from shelfplan.plans import chain
    from shelfplan.plans import sales as S
    from shelfplan.plans.masters import article_master
    table, log = chain.run_daily_sales_for_dates(spark, sf0001, ["2023-01-01", "2023-07-01", "2024-07-01"])
    t = Tables(spark, sf0001)
    full = S.daily_sales(t.sales_extract, article_master(t.article_extract)).select(
        "article_code", "franchise_code", "data_date", "actual_sales_qty", "actual_sales_value")
    assert rows(table) == rows(full)
    assert [r.status for r in log.collect()] == ["success"] * 3


def test_reconciliation_keeps_months_of_one_side(spark):
    columns = "article_code string, franchise_code string, start_of_month date, actual_sales_qty decimal(38,8), actual_sales_value decimal(38,8)"
    may, june = dt.date(2024, 5, 1), dt.date(2024, 6, 1)
    daily = spark.createDataFrame([("1", "F1", may, Decimal(2), Decimal(5)), ("1", "F1", may, Decimal(1), Decimal(5)), ("1", "F1", june, Decimal(1), Decimal(1))], columns)
    report = spark.createDataFrame([("1", "F1", may, Decimal(3), Decimal(9)), ("2", "F1", may, Decimal(4), Decimal(4))], columns)
    assert rows(RP.reconcile(daily, report)) == [
        ("1", "F1", may, 3, 3, 10, 9, True, False), ("1", "F1", june, 1, 0, 1, 0, False, False), ("2", "F1", may, 0, 4, 0, 4, False, False)]


def test_reconciliation_sums_months_apart_from_the_report(spark, sf0001):
    """No task holds the sums of the report and those of the months at once."""
    plan = RP.reconcile_report_vs_source(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    sums = [line for line in plan.splitlines() if "Aggregate(keys=[article_code" in line or "Exchange" in line]
    in_a_row = [len(list(g)) for is_sum, g in itertools.groupby(sums, lambda line: "Aggregate(" in line) if is_sum]
    assert max(in_a_row) == 2


@pytest.mark.parametrize("query, keys", [
    (RP.report_sales_week_month, ["start_of_week", "start_of_month"]), (RP.report_sales_weekly, ["start_of_week"]),
    (RP.report_sales_monthly, ["start_of_month"])])
def test_shops_of_a_busy_article_are_summed_in_many_tasks(spark, sf0001, query, keys):
    plan = query(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    dealt = ", ".join(rf"{k}#\d+" for k in ["article_code", "franchise_code", *keys])
    sums = re.findall(rf"Aggregate\(keys=\[{dealt}\], functions=\[partial_.*\n(.*)", plan)
    assert sums and all(re.search(rf"Exchange hashpartitioning\({dealt}, ", below) for below in sums)


def test_classes_store_only_the_sales_of_their_window(spark, sf0001):
    ri = R.ReplenishInputs(spark, sf0001)
    assert ri.classes("rdc").count() and ri.classes("dc").count()
    month = R.class_month()
    assert ("window", (month,)) in ri._memo and ("daily", ()) not in ri._memo


def test_order_counts_are_stored_from_the_first_window_on(spark, sf0001):
    ri = R.ReplenishInputs(spark, sf0001)
    first = dt.date(2024, 4, 1)
    counts = ri.counts(first)
    whole = S.order_counts(ri.matches()).filter((F.col("data_date") >= F.lit(first)) & (F.col("actual_sales_order_count") > 0))
    assert sorted(map(tuple, counts.collect())) == sorted(map(tuple, whole.collect())) != []
    assert ri.counts(dt.date(2024, 5, 1)) is counts
    assert ri.counts(dt.date(2024, 3, 1)).count() > counts.count()


def test_whole_run_matches_billings_to_orders_once(spark, sf0001):
    from shelfplan.plans import chain
    run = chain.PlanningRun(spark, sf0001).replenish
    assert not run.orders().select("data_date").inputFiles()
    assert not run.matches().select("data_date").inputFiles()


def test_order_quantity_rules(spark, sf001):
    ri = R.ReplenishInputs(spark, sf001)
    mm = ri.min_max("fc").select("article_code", "franchise_code", "min_qty", "max_qty", "safety_stock")
    oq = R.order_quantity_fc(spark, sf001).join(mm, on=["article_code", "franchise_code"]).collect()
    assert oq
    for r in oq:
        stock, order = float(r.stock_qty), float(r.order_qty)
        if stock > r.min_qty or r.forecast_qty is None:
            assert order == 0
        elif r.min_qty + float(r.forecast_qty) + r.safety_stock > r.max_qty:
            assert abs(order - (r.max_qty - stock)) < 1e-6
        else:
            assert abs(order - (float(r.forecast_qty) + r.safety_stock + r.min_qty - stock)) < 1e-6


def test_billed_orders_leave_the_residue_in_the_same_change(spark, monkeypatch):
    import tempfile
    from decimal import Decimal as Dec

    from shelfplan.sources import snapshots
    store, d1, d2 = tempfile.mkdtemp(prefix="orders-"), dt.date(2024, 3, 1), dt.date(2024, 2, 1)
    # Made-up orders and billings.
    orders = spark.createDataFrame([("s", "a", o, d2, Dec(1), Dec(9)) for o in ("o1", "o2", "o3", "o4")],
                                   "franchise_code string, article_code string, sales_order_id string, data_date date, "
                                   "sales_order_qty decimal(38,8), sales_order_value decimal(38,8)")
    schema = ("sales_order_id string, franchise_code string, article_code string, data_date date, actual_sales_qty decimal(38,8), "
              "actual_sales_value decimal(38,8), actual_sales_order_flag int, actual_sales_order_date date")

    def settle(*rows):
        return sorted(r.sales_order_id for r in S.settle_orders(orders, spark.createDataFrame(rows, schema), store).collect())

    def residue():
        return sorted(r.sales_order_id for r in snapshots.read(spark, store, "order_residue").collect())

    o2 = ("o2", "s", "a", d1, Dec(1), Dec(10), 0, None)
    assert settle(("o1", "s", "a", d1, Dec(1), Dec(10), 1, d2), o2) == ["o1", "o2"] and residue() == ["o3", "o4"]
    new = ("o1", "s", "a", d1, Dec(2), Dec(20), 0, None), o2, ("o3", "s", "a", d1, Dec(1), Dec(5), 1, d2)

    def fails(*_):
        raise OSError("made up for the test")

    with monkeypatch.context() as m, pytest.raises(OSError):
        m.setattr(snapshots, "_publish", fails)
        settle(*new)
    assert residue() == ["o3", "o4"] and snapshots.read(spark, store, "billing_to_orders").count() == 2
    assert settle(*new) == ["o1", "o3"] and residue() == ["o4"]
    got = {r.sales_order_id: (float(r.actual_sales_qty), r.actual_sales_order_flag, r.actual_sales_order_date)
           for r in snapshots.read(spark, store, "billing_to_orders").collect()}
    assert got == {"o1": (2.0, 1, d2), "o2": (1.0, 0, None), "o3": (1.0, 1, d2)}
    assert settle(*new) == [] and residue() == ["o4"]


def test_new_shops_take_the_assortment_of_the_category(spark):
    # Made-up sales: 40 articles of one category in shop S, one article of another.
    day = dt.date(2024, 6, 3)
    sold = [(f"a{i}", "S", day + dt.timedelta(days=i % 20), day.replace(day=1), 3 + (day.day + i % 20 - 1), float(1 + i)) for i in range(40)]
    daily = spark.createDataFrame([(a, s, d, m, d.day, v) for a, s, d, m, _, v in sold] + [("b", "S", day, day.replace(day=1), day.day, 5.0)],
                                  "article_code string, franchise_code string, data_date date, start_of_month date, day int, actual_sales_value double")
    master = spark.createDataFrame([(f"a{i}", "A") for i in range(40)] + [("b", "B")], "article_code string, cat_mch3_code string")
    months = [dt.date(2024, 7, 1), dt.date(2025, 2, 1)]
    category = spark.createDataFrame([(c, m, t) for m in months for c, t in (("A", 30.0), ("B", 10.0), ("C", None))],
                                     "cat_mch3_code string, start_of_month date, current_target double")
    opening = spark.createDataFrame([(s, m, 400.0) for s in ("N1", "N2") for m in months], "franchise_code string, start_of_month date, current_target double")
    targets = T.opening_shop_target(category, opening).union(spark.createDataFrame([("A", "S", months[0], 7.0)]))
    rows = T.allocate_new_shop_target(spark, daily, master, targets).collect()
    sums = {}
    for r in rows:
        key = r.franchise_code, r.article_code[0], r.start_of_month
        sums[key] = sums.get(key, 0) + r.sales_target_value
    assert {k: round(v, 6) for k, v in sums.items()} == {(s, c, m): t for s in ("N1", "N2") for m in months for c, t in (("a", 300.0), ("b", 100.0))}
    assert len({(r.franchise_code, r.article_code, r.start_of_month, r.start_of_week) for r in rows}) == len(rows)
    by_article = {a: sum(r.sales_target_value for r in rows if r.article_code == a) for a in ("a0", "a20")}
    assert abs(by_article["a20"] / by_article["a0"] - 21) < 1e-6


def test_pairs_without_a_forecast_have_every_week(spark):
    monday, july = dt.date(2024, 7, 29), dt.date(2024, 7, 1)
    rows = spark.createDataFrame([("a", "S", monday, july, 2.5), ("a", "S", monday, july, 1.0), ("x", "S", monday, july, 9.0)],
                                 "article_code string, franchise_code string, forecast_week date, forecast_month date, forecast_value double")
    mapping = spark.createDataFrame([("a", "S"), ("b", "S"), ("b", "S")], "article_code string, franchise_code string")
    got = {(r.article_code, r.forecast_week, r.forecast_month): r.forecast_value
           for r in FC.every_week(rows, mapping, "2024-07-15", months=2).collect()}
    weeks = [(july + dt.timedelta(days=7 * n), july) for n in range(5)] + [
        (monday + dt.timedelta(days=7 * n), dt.date(2024, 8, 1)) for n in range(5)]
    assert got == {(a, *w): 3.5 if (a, *w) == ("a", monday, july) else 0.0 for a in "ab" for w in weeks}


def test_article_reach_counts_shops_without_sketches_of_fixed_size(spark, sf0001):
    out = A.article_reach_approx(spark, sf0001)
    assert "approx_count_distinct" not in out._jdf.queryExecution().optimizedPlan().toString()
    t = Tables(spark, sf0001)
    exact = S.daily_sales(t.sales_extract, article_master(t.article_extract)).groupBy("article_code", "start_of_month").agg(
        F.countDistinct("franchise_code").alias("n"))
    both = out.join(exact, ["article_code", "start_of_month"], "full_outer").collect()
    assert both and all(abs(r.shops - r.n) <= 0.05 * r.n for r in both)


def test_sales_are_summed_before_unknown_articles_drop_out(spark):
    # Made-up billing lines: article 1 is known, and its master row comes twice.
    columns = ["billing_no", "sale_order", "article_id", "soff", "create_date", "sale_qty", "net_inc_tax"]
    lines = spark.createDataFrame([("b", "o", a, "s", "2024-01-05", "2", "3") for a in ("001", "1", "2")], columns)
    daily = S.daily_sales(lines, spark.createDataFrame([("1",), ("1",)], "article_code string"))
    assert [(r.article_code, int(r.actual_sales_qty)) for r in daily.collect()] == [("1", 4)]
    plan = daily._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join") < plan.index("sum(")
