"""Planner overrides in the stored planning tables: classes and limits set by hand.

A planner may set the class of an article, or its min and max quantity, for one tier code and month. The
nightly run takes these values into the report of classes and limits. ``apply_overrides`` brings pending ones in
between two runs: tables, reports and the list of overrides change together, so nobody sees an override as
applied that the report does not show.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfplan.functions.clean import all_of, any_of
from shelfplan.operators.persist import materialize
from shelfplan.plans.replenish import (
    TIER_KEYS, current_vs_previous, manual_class, manual_min_max, versioned_overrides, with_overrides)
from shelfplan.sources import snapshots

REPORTED = ["product_class", "min_qty", "max_qty", "safety_stock"]
# For each kind of override: its table, its values, and the reported value that each one replaces.
KINDS = {
    "class": ("abc_class", manual_class, {"manual_class": "product_class"}),
    "min_max": ("min_max", manual_min_max, {"manual_min": "min_qty", "manual_max": "max_qty"}),
}


def planned_values(limits: DataFrame, overrides: DataFrame, tier: str) -> DataFrame:
    """Class and limits that count for each row of a tier's limit table: the planner's where they are set."""
    manual = {}
    for kind, (_, _, replaces) in KINDS.items():
        limits = with_overrides(limits.drop(*replaces), overrides, tier, kind)
        manual |= {value: by for by, value in replaces.items()}
    values = [F.coalesce(F.col(manual[v]).cast(limits.schema[v].dataType), v).alias(v) if v in manual else F.col(v) for v in REPORTED]
    return limits.select("article_code", *TIER_KEYS[tier], "start_of_month", *values)


def planning_report(stored: DataFrame | None, planned: DataFrame, tier: str) -> DataFrame:
    """The stored report with a run's values as current and those that they replace as previous ones."""
    keys = ["article_code", *TIER_KEYS[tier]]
    if stored is None:
        both = [c for v in REPORTED for c in (F.col(v).alias(f"current_{v}"), F.lit(None).cast(planned.schema[v].dataType).alias(f"previous_{v}"))]
        return planned.select(*keys, *both, "start_of_month")
    return current_vs_previous(stored, planned, keys, REPORTED)


def _set_where_given(values: list[str]):
    """Guard and assignments that leave a stored value alone where the new one is null."""
    guard = lambda t, s: any_of([s(v).isNotNull() & ~t(v).eqNullSafe(s(v)) for v in values])
    return guard, {v: (lambda t, s, v=v: F.coalesce(s(v), t(v))) for v in values}


def apply_overrides(spark: SparkSession, store: str, overrides: DataFrame) -> dict[str, int]:
    """Apply the pending ones of ``overrides`` to the tables in ``store``; returns how many rows of each changed.

    Class and limit tables keep the planner's values beside the computed ones. A report shows them as current
    values if it is of the same month. The list of overrides is stored with the versions given. All of this becomes
    valid at once, and files of other months stay. Applying the same list again changes nothing.
    """
    shops = snapshots.read(spark, store, "franchise_master").select("dc_code", "rdc_code", "franchise_code")
    changes, counts = [snapshots.write(versioned_overrides(overrides), store, "manual_overrides", replaced=None)], {}
    tables = snapshots.snapshot(spark, store).parts

    def merge(new: DataFrame, table: str, keys: list[str], month: str | None = None, **options) -> None:
        written, changed = snapshots.merge(new, store, table, keys, part=month and snapshots.month_part(month), insert=False, **options)
        counts[table] = counts.get(table, 0) + changed.count() if written else counts.get(table, 0)
        changes.extend([written] if written else [])

    for tier, codes in TIER_KEYS.items():
        reported = []
        for kind, (table, manual, replaces) in KINDS.items():
            new = manual(overrides).filter(F.col("tier") == tier).select("article_code", *codes, "start_of_month", *replaces)
            if tier == "fc":
                new = new.alias("n").join(shops.alias("s"), all_of([F.col(f"n.{c}").eqNullSafe(F.col(f"s.{c}")) for c in codes]), "left_semi")
            new = materialize(new)
            if f"{table}_{tier}" in tables:
                own = ["franchise_code"] if tier == "fc" else codes
                merge(new.select("article_code", *own, "start_of_month", *replaces), f"{table}_{tier}", ["article_code", *own, "start_of_month"], "start_of_month")
            reported.append(new.withColumnsRenamed({by: f"current_{value}" for by, value in replaces.items()}))
        if f"planning_report_{tier}" in tables:
            keys = ["article_code", *codes, "start_of_month"]
            values = [f"current_{v}" for _, _, replaces in KINDS.values() for v in replaces.values()]
            both = reported[0].unionByName(reported[1], allowMissingColumns=True).groupBy(*keys).agg(*[F.max(v).alias(v) for v in values])
            guard, assigned = _set_where_given(values)
            merge(both, f"planning_report_{tier}", keys, guard=guard, set_exprs=assigned)
    snapshots.publish(spark, store, *changes)
    return counts
