"""Streaming jobs survive restarts; extract files land as they were written; versioned tables swap whole."""

from __future__ import annotations

import gzip
import os
import tempfile

from pyspark.sql import functions as F

from shelfplan.functions import clean as C
from shelfplan.plans import sales as S
from shelfplan.sources import snapshots, store
from shelfplan.sources.extracts import clean_extract, read_extract
from shelfplan.sources.seeds import seed_table
from shelfplan.sources.tables import Tables
from shelfplan.streaming import jobs as J


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_daily_stream_equals_batch_and_restarts_cleanly(spark, sf0001):
    run_dir = tempfile.mkdtemp(prefix="stream-daily-")
    path = Tables(spark, sf0001).path("sales_extract")
    first = J.daily_sales_stream(spark, path, run_dir)
    lines = S.valid_sales(S.billing_lines(Tables(spark, sf0001).sales_extract)).filter(F.col("data_date").isNotNull())
    batch = lines.groupBy("article_code", "franchise_code", "data_date").agg(
        F.sum("qty").cast(S.QTY).alias("actual_sales_qty"), F.sum("value").cast(S.QTY).alias("actual_sales_value"))
    assert _rows(first) == _rows(batch)
    again = J.daily_sales_stream(spark, path, run_dir)
    assert _rows(again) == _rows(first)


def test_dedupe_stream_keeps_each_distinct_row_once(spark, sf0001):
    run_dir = tempfile.mkdtemp(prefix="stream-dedupe-")
    path = Tables(spark, sf0001).path("sales_extract")
    out = J.dedupe_stream(spark, path, run_dir)
    src = Tables(spark, sf0001).sales_extract
    dated = src.filter(C.parse_date("create_date").isNotNull())
    want = dated.distinct()
    assert _rows(out) == _rows(want)
    assert _rows(J.dedupe_stream(spark, path, run_dir)) == _rows(out)


def test_streams_do_not_depend_on_how_the_input_is_cut(spark, sf0001):
    src = Tables(spark, sf0001).sales_extract
    split = tempfile.mkdtemp(prefix="sales-files-") + "/sales"
    src.union(src.limit(50)).repartition(4, F.rand(3)).write.parquet(split)
    run_dir = tempfile.mkdtemp(prefix="stream-split-")
    want = _rows(src.filter(C.parse_date("create_date").isNotNull()).distinct())
    assert _rows(J.dedupe_stream(spark, split, run_dir)) == want
    assert _rows(J.dedupe_stream(spark, split, run_dir)) == want


def test_dedupe_batches_do_not_read_what_is_stored(spark, sf0001, monkeypatch):
    src = Tables(spark, sf0001).sales_extract.limit(300)
    split = tempfile.mkdtemp(prefix="sales-files-") + "/sales"
    src.union(src).repartition(3).write.parquet(split)
    reads, read = [], J.snapshots.read
    monkeypatch.setattr(J.snapshots, "read", lambda *args, **more: reads.append(args) or read(*args, **more))
    out = J.dedupe_stream(spark, split, tempfile.mkdtemp(prefix="stream-reads-"))
    assert _rows(out) == _rows(src.filter(C.parse_date("create_date").isNotNull()).distinct())
    assert len(reads) == 1


def test_small_sales_files_share_a_batch(spark, sf0001, monkeypatch):
    base, run_dir = tempfile.mkdtemp(prefix="sales-base-"), tempfile.mkdtemp(prefix="stream-batches-")
    Tables(spark, sf0001).sales_extract.limit(300).repartition(4).write.parquet(f"{base}/sales_extract.parquet")
    monkeypatch.setattr(J, "new_run_dir", lambda *_: run_dir)
    out = J.stream_daily_sales(spark, base)
    assert snapshots.snapshot(spark, run_dir).batches == {"daily": 0}
    one_by_one = J.daily_sales_stream(spark, f"{base}/sales_extract.parquet", tempfile.mkdtemp(prefix="stream-files-"))
    assert _rows(out) == _rows(one_by_one)


def test_ingest_stream_is_batch_size_independent(spark, sf001):
    path = Tables(spark, sf001).path("payloads")
    one = J.ingest_upsert_stream(spark, path, tempfile.mkdtemp(prefix="stream-ingest-"))
    # The same requests split into one file per request arrive in many micro-batches.
    split_dir = tempfile.mkdtemp(prefix="payload-files-")
    p = spark.read.parquet(path)
    p.repartition(p.count(), "payload_id").write.mode("overwrite").parquet(f"{split_dir}/payloads")
    many = J.ingest_upsert_stream(spark, f"{split_dir}/payloads", tempfile.mkdtemp(prefix="stream-ingest-"), max_files=3)
    assert _rows(one) == _rows(many)
    assert one.count() > 0


def test_extract_files_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="extract-")
    cols = ["a", "b", "c"]
    # Made-up extract lines: a quote, a comma, padding, an empty record and a gzip file.
    lines = ['1|x "y"| 3 ', "2|a,b|", "||", "4|ก|5"]
    with open(os.path.join(folder, "part1.txt"), "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines[:2]) + "\n")
    with gzip.open(os.path.join(folder, "part2.txt.gz"), "wt", encoding="utf-8") as fh:
        fh.write("\n".join(lines[2:]) + "\n")
    raw = read_extract(spark, folder, cols)
    assert raw.count() == 4
    got = sorted(tuple(r) for r in clean_extract(raw).collect())
    assert got == [("1", "x y", "3"), ("2", "a_b", None), ("4", "ก", "5")]


def test_versioned_table_swaps_whole(spark):
    table_dir = tempfile.mkdtemp(prefix="table-") + "/t"
    assert store.read_table(spark, table_dir) is None
    v1 = store.write_version(spark.range(3), table_dir)
    v2 = store.write_version(spark.range(5), table_dir)
    assert v1 != v2 and store.current_version(spark, table_dir) == v2
    assert store.read_table(spark, table_dir).count() == 5


def test_landed_lines_prune_months_and_match(spark, sf001):
    from shelfplan.plans.masters import article_master
    t = Tables(spark, sf001)
    out = tempfile.mkdtemp(prefix="landed-") + "/billing"
    S.land_billing_lines(t.sales_extract, out)
    master = article_master(t.article_extract)
    landed = S.daily_sales_from_landed(spark, out, master, data_date="2024-03-01", run_date="2024-04-15")
    direct = S.daily_sales(t.sales_extract, master, data_date="2024-03-01", run_date="2024-04-15")
    assert _rows(landed) == _rows(direct)
    plan = landed._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(start_of_month" in plan


def test_seed_files_fill_a_table_once(spark):
    folder = tempfile.mkdtemp(prefix="seeds-")
    # Made-up records: a list, a single object, the text null, line ends, a long number and microseconds.
    texts = ['[{"code": "a", "name": " x\\n\\"y\\" "}, {"code": "null", "amount": 1234567890123456.12345678}]',
             '{"code": "ä", "at": "2024-01-02 03:04:05.678901", "amount": 0, "unknown": 1}']
    for i, text in enumerate(texts):
        with open(f"{folder}/{i}.json", "w", encoding="utf-8") as f:
            f.write(text)
    columns = "code string, name string, amount decimal(24,8), at timestamp_ntz"
    table = tempfile.mkdtemp(prefix="seeded-")
    first = seed_table(spark, folder, columns, table)
    got = {(r.code, r.name, str(r.amount), str(r["at"])) for r in first.collect()}
    assert got == {("a", ' x\n"y" ', "None", "None"), (None, None, "1234567890123456.12345678", "None"),
                   ("ä", None, "0E-8", "2024-01-02 03:04:05.678901")}
    assert seed_table(spark, folder, columns, table).count() == 3
