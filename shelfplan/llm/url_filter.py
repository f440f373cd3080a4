"""Allow and block lists for web pages, extended to unlisted hosts by the link graph.

Rules name a host and a path prefix and decide for the host and its subdomains. Pages that
no rule covers get the verdict of their host: trust spreads from hosts with allowed pages
along links (personalised PageRank), distrust spreads from hosts with blocked pages against
the links, to those that link there. Each listed page brings its host the same amount of trust
or distrust. A host is blocked if most of what reaches it is distrust.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfplan.llm.workspace import stage, table

RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
DAMPING = 0.85
STEPS_PER_STAGE = 4
# The walk ends when this share of all trust moves in the steps of a stage.
SETTLED = 0.01
# Second-level names under a country's domain below which owners register theirs.
SHARED_SUFFIX = r"\.(?:ac|co|com|edu|gen|go|gob|gov|gouv|mil|ne|net|nom|or|org)\.[a-z]{2}$"
MAX_DISTRUST = 0.6


def ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of a url; both empty for null and for a text without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    return ascii_lower(F.regexp_extract(url, parts, 1)), F.regexp_extract(url, parts, 2)


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits a page, or null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        rule_host, slash, rule_path = rule.partition("/")
        fits = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(slash + rule_path)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def host_links(pages: DataFrame) -> DataFrame:
    """Rows (source, target, weight) from pages with host and html: links between different hosts.

    A host also links to the domain above it and back, as both belong to one site; the walk
    up ends at the domain that an owner registers, such as ``a.com`` or ``a.co.uk``.
    """
    targets = F.regexp_extract_all("html", F.lit(r"""(?i)\bhref\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""), F.lit(1))
    outward = pages.select(F.col("host").alias("source"), F.explode(F.array_distinct(F.transform(targets, ascii_lower))).alias("target"))
    links = outward.groupBy("source", "target").agg(F.count("*").alias("weight"))
    labels = F.split("host", r"\.")
    known = links.select(F.col("target").alias("host")).union(pages.select("host")).filter("host <> ''").distinct()
    above = F.size(labels) - F.when(F.col("host").rlike(SHARED_SUFFIX), 3).otherwise(2)
    ups = known.select(F.explode(F.transform(F.sequence(F.lit(1), F.greatest(above, F.lit(1))), lambda i: F.struct(
        F.array_join(F.slice(labels, i, F.size(labels)), ".").alias("source"),
        F.array_join(F.slice(labels, i + 1, F.size(labels)), ".").alias("target")))).alias("up"), above.alias("n"))
    ups = ups.filter("n > 0").select("up.*").distinct()
    site = ups.union(ups.select("target", "source")).withColumn("weight", F.lit(1))
    return links.union(site).filter("source <> target and source <> '' and target <> ''").groupBy("source", "target").agg(F.sum("weight").alias("weight"))


def spread(links: DataFrame, seeds: DataFrame) -> DataFrame:
    """Rows (kind, host, rank): personalised PageRank from weighted seeds, for each kind on its own links.

    ``links`` has kind, source, target and weight, ``seeds`` kind, host and mass.
    """
    out = links.groupBy("kind", "source").agg(F.sum("weight").alias("out"))
    flow = stage(links.join(out, ["kind", "source"]).select("kind", F.col("source").alias("host"), "target",
                                                           (DAMPING * F.col("weight") / F.col("out")).alias("share")), "link-shares")
    start = stage(seeds.select("kind", "host", F.col("mass").cast("double").alias("rank")), "seeds")
    rank, moving = start, True
    while moving:
        before = rank
        for _ in range(STEPS_PER_STAGE):
            moved = rank.join(flow, ["kind", "host"]).select("kind", F.col("target").alias("host"), (F.col("rank") * F.col("share")).alias("rank"))
            rank = (moved.union(start.withColumn("rank", F.col("rank") * (1 - DAMPING)))
                    .groupBy("kind", "host").agg(F.sum("rank").alias("rank")))
        rank = stage(rank, "ranks")
        change = before.withColumn("rank", -F.col("rank")).union(rank).groupBy("kind", "host").agg(F.abs(F.sum("rank")).alias("change"))
        total, mass = change.agg(F.sum("change")).first()[0], start.agg(F.sum("rank")).first()[0]
        moving = bool(total and total > SETTLED * mass)
    return rank


def host_verdicts(pages: DataFrame) -> DataFrame:
    """Rows (host, trust, distrust, blocked) from pages with host, html and listed ('allow', 'block' or null)."""
    links = host_links(pages)
    both = links.withColumn("kind", F.lit("allow")).unionByName(
        links.select(F.col("target").alias("source"), F.col("source").alias("target"), "weight", F.lit("block").alias("kind")))
    seeds = (pages.filter("listed is not null and host <> ''").groupBy(F.col("listed").alias("kind"), "host")
             .agg(F.count("*").alias("mass")))
    of_kind = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("rank"))), F.lit(0.0))
    return (spread(both, seeds).groupBy("host").agg(of_kind("allow").alias("trust"), of_kind("block").alias("distrust"))
            .withColumn("blocked", F.col("distrust") > MAX_DISTRUST * (F.col("trust") + F.col("distrust"))))


def judge_pages(pages: DataFrame, rules: dict[str, str] = RULES, id_col: str = "page_id", url_col: str = "url",
                html_col: str = "html") -> DataFrame:
    """Rows (page_id, host, path, rule, verdict), one per input row.

    The longest fitting rule decides; without one the host's verdict does, and a host that
    neither trust nor distrust reaches is allowed, as are pages without a host. A null html
    has no links. Ids may be null or repeat.
    """
    host, path = host_and_path(F.col(url_col))
    read = pages.select(F.col(id_col).alias("page_id"), host.alias("host"), path.alias("path"), F.col(html_col).alias("html"))
    read = read.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    verdicts = F.create_map(*[F.lit(x) for rule in rules.items() for x in rule]) if rules else F.lit(None)
    listed = F.when(F.col("rule").isNotNull(), verdicts[F.col("rule")]) if rules else F.lit(None).cast("string")
    read = read.withColumn("listed", listed)
    blocked = host_verdicts(read).filter("blocked").select("host", "blocked")
    return read.drop("html").join(blocked, "host", "left").select(
        "page_id", "host", "path", "rule",
        F.coalesce("listed", F.when(F.col("blocked"), "block").otherwise("allow")).alias("verdict"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict of every web page."""
    return judge_pages(table(spark, folder, "pages"))
