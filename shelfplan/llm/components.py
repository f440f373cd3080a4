"""Connected components of a large graph given as an edge table.

Alternating large-star and small-star steps: each step relinks neighbours to
the smallest node around them, until every component is a star around its
smallest node. Each step is one grouped minimum and one join, so no node's
neighbourhood is ever collected, and the number of rounds grows with the
logarithm of the longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfplan.llm.workspace import stage


def _relink(edges: DataFrame) -> DataFrame:
    """For rows (u, v): each v and u itself linked to the smallest of u and all its v."""
    least = edges.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
    return edges.join(least, "u").select("u", "v", "m")


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("u", "v").union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return _relink(both).filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    linked = _relink(down)
    return (linked.select(F.col("v").alias("u"), F.col("m").alias("v"))
            .union(linked.select("u", F.col("m").alias("v")))
            .filter("u <> v").distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """Components of the undirected graph with edges (u, v): rows (node, component).

    ``component`` is the smallest node of the component and has a row of its own
    only where it appears in no edge as the larger end, that is: each node other
    than the smallest has exactly one row. Loops, repeated edges and rows with a
    null end change nothing; an empty edge table gives an empty result.
    """
    links = stage(edges.filter("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
                  .distinct(), "links")
    mark = None
    while True:
        seen = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if seen == mark or not seen[0]:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component"))
        mark = seen
        links = stage(_small_star(_large_star(links)), "links")
