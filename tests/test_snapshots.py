"""Stored tables change part by part and together; streams of many small batches stay quick to read."""

from __future__ import annotations

import re
import tempfile

import pytest
from pyspark.sql import functions as F

from shelfplan.sources import snapshots


@pytest.fixture
def store():
    return tempfile.mkdtemp(prefix="snapshots-")


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_many_batches_are_few_folders_and_one_scan(spark, store, monkeypatch):
    monkeypatch.setattr(snapshots, "JOINED_AT_ONCE", 3)
    sums = lambda rows: rows.groupBy("code").agg(F.sum("n").alias("n"))
    for batch in range(20):
        rows = spark.createDataFrame([("a", batch), ("b", 1)], "code string, n long").coalesce(1)
        snapshots.add_batch(rows, store, "t", batch, "code", sums)
        snapshots.add_batch(rows, store, "t", batch, "code", sums)
    table = snapshots.read(spark, store, "t")
    assert _rows(sums(table)) == [("a", sum(range(20))), ("b", 20)]
    folders = snapshots.snapshot(spark, store).parts["t"]
    assert all(len(f) <= 2 * 4 for f in folders.values()) and table.count() <= 16
    assert len(re.findall("FileScan", table._jdf.queryExecution().executedPlan().toString())) == 1


DAYS = "code string, day date, n int"


def _days(spark, *rows):
    return spark.createDataFrame(rows, DAYS.replace("date", "string")).withColumn("day", F.to_date("day"))


def test_merge_rewrites_touched_months_only(spark, store):
    month = snapshots.month_part("day")

    def merge(*rows):
        written, changed = snapshots.merge(_days(spark, *rows), store, "t", ["code", "day"], part=month)
        changed = [(r.code, str(r.day), r.n) for r in changed.collect()]
        if written:
            snapshots.publish(spark, store, written)
        return sorted(changed), snapshots.snapshot(spark, store).parts["t"]

    first = ("a", "2024-01-05", 1), ("b", "2024-01-06", 2), ("a", "2024-02-01", 3), (None, None, 4)
    changed, before = merge(*first[:3])
    assert changed == sorted(first[:3])
    changed, after = merge(("a", "2024-02-01", 3), ("b", "2024-01-06", 5), ("c", "2024-01-07", 6))
    assert changed == [("b", "2024-01-06", 5), ("c", "2024-01-07", 6)]
    assert after["2024-01"] != before["2024-01"]
    changed, again = merge(("b", "2024-01-06", 5))
    assert changed == [] and again == after
    _, last = merge(first[3])
    assert {p: last[p] for p in after} == after and last.keys() - after.keys() == {"none"}
    assert snapshots.read(spark, store, "t").columns == ["code", "day", "n"]
    assert snapshots.read(spark, store, "t").count() == 5 and snapshots.read(spark, store, "t", ["2024-01"]).count() == 3


def test_two_tables_change_together(spark, store, monkeypatch):
    one, two = spark.range(3), spark.range(5)
    snapshots.publish(spark, store, snapshots.write(one, store, "a"), snapshots.write(one, store, "b"))
    changes = snapshots.write(two, store, "a", replaced=None), snapshots.write(two, store, "b", replaced=None)

    def fails(*_):
        raise OSError("made up for the test")

    with monkeypatch.context() as m, pytest.raises(OSError):
        m.setattr(snapshots, "_publish", fails)
        snapshots.publish(spark, store, *changes)
    assert [snapshots.read(spark, store, t).count() for t in "ab"] == [3, 3]
    snapshots.publish(spark, store, *changes)
    assert [snapshots.read(spark, store, t).count() for t in "ab"] == [5, 5]
    assert snapshots.read(spark, store, "c") is None


def test_empty_rows_make_an_empty_table(spark, store):
    snapshots.add_batch(spark.range(0), store, "t", 0)
    assert snapshots.read(spark, store, "t").columns == ["id"] and snapshots.read(spark, store, "t").count() == 0
