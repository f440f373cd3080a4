"""Spark session settings for planning jobs.

On a cluster the session comes from the platform; ``configure`` only adds
the SQL settings the jobs rely on (UTC clock, AQE with skew handling).
``local_session`` builds a small session for laptops and tests.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    for k, v in JOB_SETTINGS.items():
        spark.conf.set(k, v)
    return spark


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "shelfplan",
                  checkpoint_dir: str | None = None) -> SparkSession:
    b = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for k, v in JOB_SETTINGS.items():
        b = b.config(k, v)
    if checkpoint_dir:
        b = b.config("spark.checkpoint.dir", checkpoint_dir)
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    Taken from ``spark.checkpoint.dir``; a job never falls back to a local
    temporary folder, because other executors could not read it.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a shared folder")
    return d.rstrip("/")


def output_dir(spark: SparkSession) -> str:
    """Folder for tables that a job keeps: that of ``spark.checkpoint.dir``, else the session's warehouse folder."""
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return (d or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")



_SHIPPED_FLAG = "shelfplan.package.shipped"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (grouped-map and partition functions).

    Workers unpickle those functions by module name. When the package is
    not installed on the executors, a zip of it is added to the session
    once with ``addPyFile``, which Spark copies to every executor.
    """
    if spark.conf.get(_SHIPPED_FLAG, "false") == "true":
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="shelfplan-pkg-"), "shelfplan.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    spark.sparkContext.addPyFile(archive)
    spark.conf.set(_SHIPPED_FLAG, "true")
