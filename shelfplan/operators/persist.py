"""Materialising intermediate results that several steps of one job reuse.

With ``spark.checkpoint.dir`` set (a shared folder on a cluster), the result
is checkpointed: written once, lineage cut, and readable by every executor
even after the executors that computed it are lost. Without it the result
is persisted in executor memory and disk; a lost block is recomputed from
its lineage.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame


def checkpoint_dir_set(df: DataFrame) -> bool:
    spark = df.sparkSession
    return bool(spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir())


def materialize(df: DataFrame) -> DataFrame:
    if checkpoint_dir_set(df):
        sc = df.sparkSession.sparkContext
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(df.sparkSession.conf.get("spark.checkpoint.dir"))
        return df.checkpoint(eager=True)
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def memoized(method=None, *, store: bool = True):
    """Method decorator: build a DataFrame once per (object, arguments).

    With ``store`` (the default) the result is materialised; small inputs
    that are cheaper to recompute than to write keep only the built plan.
    """
    def decorate(fn):
        def wrapper(self, *args):
            cache = self.__dict__.setdefault("_memo", {})
            key = (fn.__name__, args)
            if key not in cache:
                df = fn(self, *args)
                cache[key] = materialize(df) if store else df
            return cache[key]
        wrapper.__name__ = fn.__name__
        wrapper.__doc__ = fn.__doc__
        return wrapper
    return decorate(method) if method is not None else decorate
