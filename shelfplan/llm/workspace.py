"""Input tables and intermediate tables of the corpus jobs.

Intermediate results that a job reads more than once are written as Parquet
below the shared folder named by ``spark.checkpoint.dir``: every executor can
read them, and losing an executor loses nothing that was written.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from shelfplan.sources.tables import Tables


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return Tables(spark, folder).read(name)


def shared_folder(spark: SparkSession) -> str:
    """The folder in ``spark.checkpoint.dir``; a temporary one only for a local session that sets none."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        if not spark.sparkContext.master.startswith("local["):
            raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder that all executors share")
        folder = tempfile.mkdtemp(prefix="shelfplan-")
        spark.conf.set("spark.checkpoint.dir", folder)
    return folder.rstrip("/")


def unused(df: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``df`` has it."""
    while name in df.columns:
        name += "_"
    return name


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared folder and read it back: computed once, with its lineage cut."""
    path = f"{shared_folder(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
