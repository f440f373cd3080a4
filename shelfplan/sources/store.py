"""Versioned table folders: atomic replace on plain Parquet.

A stored table is a folder holding one sub-folder per version and one small
marker file per published version (``_CURRENT.<version>``). Version names
sort by creation time; the live version is the greatest published one. A
writer writes a complete new version and then publishes its marker with an
atomic rename, so readers see either the old or the new table, never a
partial one. Nothing is deleted: earlier versions stay until an operator
removes them.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

POINTER = "_CURRENT"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def current_version(spark: SparkSession, table_dir: str) -> str | None:
    fs, root, jvm = _fs(spark, table_dir)
    if not fs.exists(root):
        return None
    names = [st.getPath().getName() for st in fs.listStatus(root)]
    published = sorted(n[len(POINTER) + 1:] for n in names if n.startswith(POINTER + "."))
    return published[-1] if published else None


def read_table(spark: SparkSession, table_dir: str) -> DataFrame | None:
    v = current_version(spark, table_dir)
    return None if v is None else spark.read.parquet(f"{table_dir}/{v}")


def write_version(df: DataFrame, table_dir: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version and make it the live one; returns the version name."""
    spark = df.sparkSession
    version = f"v-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(f"{table_dir}/{version}")
    fs, _, jvm = _fs(spark, table_dir)
    tmp = jvm.org.apache.hadoop.fs.Path(f"{table_dir}/._publishing.{version}")
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(version.encode("utf-8")))
    finally:
        out.close()
    fs.rename(tmp, jvm.org.apache.hadoop.fs.Path(f"{table_dir}/{POINTER}.{version}"))
    return version

