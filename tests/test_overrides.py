"""Planner overrides reach tables, reports and the list of overrides in one change. All overrides are made up for the tests."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from shelfplan.plans import overrides as O
from shelfplan.sources import snapshots

MAY, JUNE = dt.date(2024, 5, 1), dt.date(2024, 6, 1)
KEYS = "article_code string, dc_code string, rdc_code string, franchise_code string, start_of_month date"
LIMITS = KEYS + ", product_class string, min_qty bigint, max_qty bigint, safety_stock bigint"
OVERRIDES = "kind string, tier string, " + KEYS + ", adjust_version int, update_date timestamp, manual_class string, manual_min double, manual_max double"


@pytest.fixture
def limits(spark):
    return spark.createDataFrame([("a", "D", "R", "S", JUNE, "A", 5, 9, 1), ("b", "D", "R", "S", JUNE, "B", 5, 9, 1),
                                  ("a", None, None, "T", JUNE, "C", 5, 9, 1)], LIMITS)


@pytest.fixture
def pending(spark):
    at = dt.datetime(2024, 6, 2)
    return spark.createDataFrame(
        [("class", "fc", "a ", "D", "R", "S", JUNE, -1, at, " c", None, None), ("class", "fc", "a", "D", "R", "S", JUNE, 3, at, "B", None, None),
         ("min_max", "fc", "b", "D", "R", "S", JUNE, -1, at, None, 6.2, -1.0), ("class", "fc", "b", "D", "R", "S", MAY, -1, at, "A", None, None),
         ("class", "fc", "a", "X", "R", "S", JUNE, -1, at, "B", None, None), ("class", "fc", "unknown", "D", "R", "S", JUNE, -1, at, "B", None, None)], OVERRIDES)


@pytest.fixture
def store(spark, limits):
    """Stored tables of a shop tier, with two months of classes."""
    folder = tempfile.mkdtemp(prefix="overrides-")
    no_values = limits.select("*", *[F.lit(None).cast("decimal(20,0)").alias(c) for c in ("manual_min", "manual_max")])
    classes = limits.select("article_code", "franchise_code", F.explode(F.array(F.lit(MAY), F.lit(JUNE))).alias("start_of_month"),
                            F.col("product_class").alias("class_by_order"), F.lit(None).cast("string").alias("manual_class"))
    report = O.planning_report(None, limits, "fc")
    month = snapshots.month_part("start_of_month")
    shops = limits.select("franchise_code", "dc_code", "rdc_code").distinct()
    for name, rows, keys, part in (("franchise_master", shops, ["franchise_code"], None),
                                   ("abc_class_fc", classes, ["article_code", "franchise_code", "start_of_month"], month),
                                   ("min_max_fc", no_values, ["article_code", "franchise_code", "start_of_month"], month),
                                   ("planning_report_fc", report, ["article_code", "dc_code", "rdc_code", "franchise_code"], None)):
        snapshots.publish(spark, folder, snapshots.merge(rows, folder, name, keys, part=part)[0])
    return folder


def current(report):
    return {(r.article_code, r.franchise_code): (r.current_product_class, r.current_min_qty, r.current_max_qty) for r in report.collect()}


def test_tables_report_and_list_change_together(spark, store, limits, pending, monkeypatch):
    read = lambda name: snapshots.read(spark, store, name)
    planned = {("a", "S"): ("C", 5, 9), ("b", "S"): ("B", 7, 9), ("a", "T"): ("C", 5, 9)}

    def fails(*_):
        raise OSError("made up for the test")

    with monkeypatch.context() as m, pytest.raises(OSError):
        m.setattr(snapshots, "_publish", fails)
        O.apply_overrides(spark, store, pending)
    assert current(read("planning_report_fc")) == current(O.planning_report(None, limits, "fc")) and read("manual_overrides") is None

    assert O.apply_overrides(spark, store, pending) == {"abc_class_fc": 2, "min_max_fc": 1, "planning_report_fc": 2}
    classes = {(r.article_code, r.franchise_code, r.start_of_month): r.manual_class for r in read("abc_class_fc").collect()}
    assert {k: c for k, c in classes.items() if c} == {("a", "S", JUNE): "C", ("b", "S", MAY): "A"} and len(classes) == 6
    assert current(read("planning_report_fc")) == planned
    assert sorted(r.adjust_version for r in read("manual_overrides").collect()) == [1, 1, 1, 1, 3, 4]

    # The next run finds the same values, whether it reads the list with or without versions.
    for known in (pending, read("manual_overrides")):
        again = O.planned_values(limits, known, "fc")
        assert current(O.planning_report(read("planning_report_fc"), again, "fc")) == planned
    before = snapshots.snapshot(spark, store).parts
    assert set(O.apply_overrides(spark, store, pending).values()) == {0}
    after = snapshots.snapshot(spark, store).parts
    assert all(after[t] == before[t] for t in before if t != "manual_overrides")


def test_a_later_month_moves_planned_values_to_previous(spark, limits, pending):
    first = O.planning_report(None, O.planned_values(limits, pending, "fc"), "fc")
    july = limits.withColumn("start_of_month", F.lit(dt.date(2024, 7, 1)))
    rows = O.planning_report(first, O.planned_values(july, pending, "fc"), "fc").filter("article_code = 'a' and franchise_code = 'S'").collect()
    assert [(r.previous_product_class, r.current_product_class, str(r.start_of_month)) for r in rows] == [("C", "A", "2024-07-01")]


def test_reshaped_table_keeps_every_row(spark, monkeypatch):
    folder = tempfile.mkdtemp(prefix="reshape-")
    old = spark.createDataFrame([(" a", "1"), (" a", "1"), (None, "x")], "code string, n string")
    snapshots.publish(spark, folder, snapshots.write(old, folder, "t"))
    seen = []
    publish = snapshots._publish
    monkeypatch.setattr(snapshots, "_publish", lambda *how: (seen.append(snapshots.read(spark, folder, "t").collect()), publish(*how)))
    snapshots.reshape(spark, folder, "t", [F.trim("code").alias("code"), F.expr("try_cast(n as int)").alias("number")])
    assert [sorted(map(str, rows)) for rows in seen] == [sorted(map(str, old.collect()))]
    new = snapshots.read(spark, folder, "t")
    assert new.dtypes == [("code", "string"), ("number", "int")]
    assert sorted(map(str, new.collect())) == ["Row(code='a', number=1)", "Row(code='a', number=1)", "Row(code=None, number=None)"]
