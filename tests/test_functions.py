"""Column expressions against plain Python on small rows built here, odd values included."""

from __future__ import annotations

import datetime as dt
import hashlib
import re
from statistics import NormalDist

from shelfplan.functions import clean as C
from shelfplan.functions import dates as D
from shelfplan.functions.hashing import hash32, hash64
from shelfplan.functions.stats import normal_quantile
from shelfplan.plans import reports, sales


def test_code_cleaning(spark):
    rows = [("000102",), ("00000",), (" 0042 ",), ("12 03",), ("",), (None,), ("0102",)]
    df = spark.createDataFrame(rows, "c string")
    got = [tuple(r) for r in df.select(C.article_code("c"), C.sales_article_code("c")).collect()]
    assert got == [("102", "102"), ("", ""), ("42", "42"), ("12 03", "12 03"), ("", ""), (None, None), ("102", "0102")]


def test_amounts_and_flags(spark):
    rows = [("5%",), ("5",), ("-5%",), (" 5 %",), ("",), (" ",), ("#N/A",), (None,), ("x",), ("X ",)]
    df = spark.createDataFrame(rows, "c string")
    out = df.select(C.parse_amount("c").cast("double").alias("a"), C.percent_multiplier("c").cast("double").alias("p"),
                    C.yes_no_flag("c").alias("f")).collect()
    assert [r.a for r in out[4:8]] == [0.0, 0.0, 0.0, 0.0]
    assert out[1].a == 5.0 and out[0].a is None
    assert [r.p for r in out[:5]] == [1.05, 1.05, 0.95, 1.05, 1.0]
    assert [r.f for r in out[4:]] == ["No", "No", "#n/a", "No", "Yes", "Yes"]


def test_dates(spark):
    days = [dt.date(2024, 2, 29), dt.date(2024, 3, 3), dt.date(2024, 3, 4), dt.date(2023, 12, 31)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    out = df.select(D.week_start("d").alias("w"), D.day_of_week_sunday0("d").alias("dow"),
                    D.week_sync(D.week_start("d"), D.month_start("d")).alias("s")).collect()
    for d, r in zip(days, out):
        assert r.w == d - dt.timedelta(days=d.weekday())
        assert r.dow == (d.weekday() + 1) % 7
        assert r.s == max(r.w, d.replace(day=1))
    assert D.add_months(dt.date(2024, 1, 31), 1) == dt.date(2024, 2, 29)


def test_parse_date_takes_no_other_form(spark):
    texts = ["2024-1-05", "2024-01-5T", "12024-1-05", "2023-02-30", "2024/01/05", " 2024-02-29 ", "0001-01-01"]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, c string").orderBy("i")
    assert [r[0] for r in df.select(C.parse_date("c")).collect()] == [None] * 5 + [dt.date(2024, 2, 29), dt.date(1, 1, 1)]


def test_sales_scans_are_short_enough_to_be_compiled(spark, sf0001):
    """Java leaves methods of more than 8,000 bytes uncompiled, which takes three times as long."""
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("codegen")
    for query in (sales.monthly_sales_category_query, reports.report_sales_monthly, sales.match_billing_to_orders_query):
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        try:
            code = query(spark, sf0001)._jdf.queryExecution().explainString(mode)
        finally:
            spark.conf.set("spark.sql.adaptive.enabled", "true")
        sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", code)]
        assert sizes and max(sizes) < 8000


def test_parse_date_is_lenient(spark):
    df = spark.createDataFrame([("2024-02-30",), (" 2024-01-05 ",), ("",), ("junk",)], "c string")
    assert [r[0] for r in df.select(C.parse_date("c")).collect()] == [None, dt.date(2024, 1, 5), None, None]


def _py_hash(code: str, digits: int, bits: int) -> int:
    u = int(hashlib.md5(code.encode("utf-8")).hexdigest()[:digits], 16)
    return u - 2**bits if u >= 2 ** (bits - 1) else u


def test_hashes_match_python(spark):
    codes = ["1", "102", "", "ก", "999999999999", "0"]
    df = spark.createDataFrame([(c,) for c in codes], "c string")
    for c, r in zip(codes, df.select(hash32("c").alias("h32"), hash64("c").alias("h64")).collect()):
        assert r.h32 == _py_hash(c, 8, 32)
        assert r.h64 == _py_hash(c, 16, 64)


def test_normal_quantile(spark):
    ps = [0.001, 0.02, 0.5, 0.8, 0.85, 0.9, 0.95, 0.99, 0.9999]
    df = spark.createDataFrame([(p,) for p in ps], "p double")
    got = [r[0] for r in df.select(normal_quantile("p")).collect()]
    for p, z in zip(ps, got):
        assert abs(z - NormalDist().inv_cdf(p)) < 1e-6
    edge = spark.createDataFrame([(0.0,), (1.0,), (None,)], "p double").select(normal_quantile("p")).collect()
    assert [r[0] for r in edge] == [None, None, None]


def test_clean_field_is_idempotent(spark):
    df = spark.createDataFrame([(' "a,b" ',), ("x",), (None,), ("  ",)], "c string")
    once = df.select(C.clean_field("c").alias("c"))
    twice = once.select(C.clean_field("c").alias("c"))
    assert once.collect() == twice.collect()
    assert [r.c for r in once.collect()] == ["a_b", "x", None, ""]


def test_int_or_zero(spark):
    rows = spark.createDataFrame([(" 12 ",), ("pancakes",), ("",), ("99999999999",), (None,), ("-3",)], "t string")
    assert [r[0] for r in rows.select(C.int_or_zero("t")).collect()] == [12, 0, 0, 0, None, -3]
