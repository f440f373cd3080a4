"""Newest-version selection per key.

Extracts deliver several versions of one record. ``latest_rows`` keeps every
row that carries the greatest ordering tuple of its key (ties kept);
``pick_latest`` keeps exactly one row per key.

Both are written as aggregations, not as windows over the whole key: the
per-key maximum is combined map-side before the shuffle, so a key holding a
large share of all rows costs one small partial aggregate per task instead
of one huge sort in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _struct(cols: Sequence[str | Column]) -> Column:
    return F.struct(*[F.col(c) if isinstance(c, str) else c for c in cols])


_DAY_BITS = 23  # days since 1970 plus an offset fit in 23 bits for years -9500 .. 11000


def _packed_dates(df: DataFrame, order: Sequence[str]) -> Column | None:
    """One sortable bigint for up to two date columns (null lowest), else None.

    A single primitive lets the per-key maximum run as a hash aggregate
    instead of a sort-based aggregate over a struct.
    """
    if not 1 <= len(order) <= 2 or any(dict(df.dtypes)[c] != "date" for c in order):
        return None
    packed = F.lit(0).cast("bigint")
    for c in order:
        days = F.datediff(F.col(c), F.lit("1970-01-01").cast("date")).cast("bigint") + F.lit(2 ** (_DAY_BITS - 1) + 1)
        packed = packed * F.lit(2 ** _DAY_BITS) + F.coalesce(days, F.lit(0).cast("bigint"))
    return packed


def latest_rows(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Rows whose ``order`` tuple equals the greatest tuple of their key.

    Nulls in the ordering columns count as smaller than any value.
    """
    packed = _packed_dates(df, order)
    ordering = packed if packed is not None else _struct(order)
    with_ord = df.withColumn("_ord", ordering)
    best = with_ord.groupBy(*keys).agg(F.max("_ord").alias("_best"))
    joined = with_ord.join(best, on=list(keys), how="inner")
    return joined.filter(F.col("_ord").eqNullSafe(F.col("_best"))).drop("_ord", "_best")


def latest_rows_each(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Rows where every ``order`` column equals its own per-key maximum.

    Unlike ``latest_rows`` the maxima are taken column by column, so a key
    can keep no row when the greatest values sit on different rows.
    """
    aggs = [F.max(c).alias(f"_max_{c}") for c in order]
    best = df.groupBy(*keys).agg(*aggs)
    joined = df.join(best, on=list(keys), how="inner")
    cond = F.lit(True)
    for c in order:
        cond = cond & (F.col(c) == F.col(f"_max_{c}"))
    return joined.filter(cond).drop(*[f"_max_{c}" for c in order])


def pick_latest(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the greatest ``order`` tuple, the other columns breaking ties.

    The choice among tied rows is deterministic (greatest remaining values).
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.max(_struct([*order, *rest])).alias("_row")
    out = df.groupBy(*keys).agg(packed)
    return out.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in [*order, *rest]]).select(*df.columns)


def pick_first(df: DataFrame, keys: Sequence[str], sort: Sequence[Column]) -> DataFrame:
    """One row per key: the smallest tuple of ``sort`` expressions (ascending).

    Express descending order by negating a number and nulls-last by a
    leading ``isNull()`` flag. Computed as a map-side-combined ``min``.
    """
    rest = list(df.columns)
    fields = [e.alias(f"_s{i}") for i, e in enumerate(sort)] + [F.col(c) for c in rest]
    out = df.groupBy(*keys).agg(F.min(F.struct(*fields)).alias("_row"))
    return out.select(*[F.col(f"_row.{c}").alias(c) for c in rest])


def pick_any(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key among rows that may differ (deterministic choice)."""
    return pick_latest(df, keys, [])
