"""Access to the input tables of a planning run.

A run reads its inputs from one folder holding one Parquet dataset per table
(``<folder>/<name>.parquet``). ``Tables`` reads them lazily so that Catalyst
prunes columns and pushes filters into each scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Input tables of the planning workload.
INPUT_TABLES = [
    "sales_extract", "order_extract", "article_extract", "price_extract",
    "vendor_extract", "grouping_extract", "tier_caps", "sales_targets",
    "stock_snapshots", "manual_overrides", "payloads", "task_log",
]


class Tables:
    """Lazy reader of the table folder ``base``."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.base}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def exists(self, name: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(self.path(name))
        fs = hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return bool(fs.exists(hpath))

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.read(name)
