"""Document quality from the text and from the record of its site and section.

A logistic regression on a few plain text measures, fitted on labelled documents, gives
each document's own evidence. The same evidence, summed over all documents of a site and of
a section of it, gives the share of good documents there. These shares are estimated with
hierarchical empirical Bayes: a site's share is shrunk towards that of all documents and a
section's towards that of its site, the more so the fewer documents it has. How strongly is
fitted to how much sites and sections really differ. A document's final odds are its own
odds, moved by how much its section's odds differ from the overall odds.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfplan.llm.quality_rules import words_of
from shelfplan.llm.workspace import stage, table

MAX_LABELLED = 20_000
MIN_QUALITY = 0.5
MAX_PRIOR_DOCS = 1000.0
MEASURES = ["length", "word_length", "distinct_words", "word_variety", "capitals", "symbols"]


def with_measures(docs: DataFrame, text_col: str) -> DataFrame:
    """``docs`` with the columns of ``MEASURES``; a null text counts as empty."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    n_words = F.greatest(F.size("_words"), F.lit(1))
    n_chars = F.greatest(F.length(text), F.lit(1))
    kinds = F.greatest(F.size(F.array_distinct("_words")), F.lit(1))
    return docs.withColumn("_words", words_of(text)).withColumns({
        "length": F.log1p(F.size("_words")),
        "word_length": F.log(n_chars / n_words),
        "distinct_words": kinds / n_words,
        "word_variety": F.log(kinds) / F.log(n_words + 1),
        "capitals": F.length(F.regexp_replace(text, r"\P{Lu}+", "")) / n_chars,
        "symbols": F.length(F.regexp_replace(text, r"[\p{L}\p{N}\s.,;:'-]+", "")) / n_chars,
    }).drop("_words")


def fit_evidence(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "quality", max_labelled: int = MAX_LABELLED) -> Column:
    """Log-odds of good quality as an expression over ``MEASURES``.

    Fitted on at most ``max_labelled`` labelled documents, those with the lowest hashed ids.
    Labels other than 0 and 1 are left out. Without labels of both kinds there is no
    evidence against any document, and the log-odds are a constant 2.
    """
    known = (labels.select(F.col(id_col).alias("_id"), F.col(label_col).cast("double").alias("label"))
             .filter("label in (0, 1) and _id is not null").orderBy(F.xxhash64("_id"), "label").limit(max_labelled))
    rows = with_measures(docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
                         .join(F.broadcast(known), "_id"), "_text").drop("_text")
    rows = stage(rows, "labelled-measures")
    if rows.select("label").distinct().count() < 2:
        return F.lit(2.0)
    fitted = LogisticRegression(maxIter=50, regParam=1e-4).fit(VectorAssembler(inputCols=MEASURES, outputCol="features").transform(rows))
    return sum((F.lit(float(w)) * F.col(m) for w, m in zip(fitted.coefficients, MEASURES)), F.lit(float(fitted.intercept)))


def _logit(p: Column) -> Column:
    return F.log(p / (1 - p))


def _shrink(groups: DataFrame, towards: Column) -> DataFrame:
    """``groups`` (n, good) with ``share``: the good share, shrunk by a weight fitted to all groups."""
    raw, noise = F.col("good") / F.col("n"), F.col("towards") * (1 - F.col("towards"))
    apart = groups.withColumn("towards", towards).agg(
        F.sum(F.col("n") * (raw - F.col("towards")) ** 2).alias("spread"), F.sum(noise).alias("by_chance"),
        F.sum(F.col("n") * noise).alias("total"), F.sum("n").alias("docs"))
    real = (F.col("spread") - F.col("by_chance")) / F.col("docs")
    weight = F.when(real > 0, F.least(F.lit(MAX_PRIOR_DOCS), F.col("total") / F.col("docs") / real))
    prior = apart.select(F.coalesce(weight, F.lit(MAX_PRIOR_DOCS)).alias("_weight"))
    return (groups.crossJoin(F.broadcast(prior))
            .withColumn("share", (F.col("good") + towards * F.col("_weight")) / (F.col("n") + F.col("_weight"))).drop("_weight"))


def section_odds(scored: DataFrame) -> DataFrame:
    """Rows (site, section, shift) from rows (site, section, evidence).

    ``shift`` is by how much the log-odds of the section's good share exceed those of all documents.
    """
    good = 1 / (1 + F.exp(-F.col("evidence")))
    sections = stage(scored.groupBy("site", "section").agg(F.count("*").alias("n"), F.sum(good).alias("good")), "sections")
    overall = sections.agg(((F.sum("good") + 1) / (F.sum("n") + 2)).alias("overall"))
    sites = sections.groupBy("site").agg(F.sum("n").alias("n"), F.sum("good").alias("good")).crossJoin(F.broadcast(overall))
    sites = _shrink(sites, F.col("overall")).select(F.col("site").alias("_site"), "overall", F.col("share").alias("site_share"))
    placed = sections.join(sites, F.col("site").eqNullSafe(F.col("_site"))).drop("_site")
    return _shrink(placed, F.col("site_share")).select(
        F.col("site").alias("_site"), F.col("section").alias("_section"),
        (_logit(F.col("share")) - _logit(F.col("overall"))).alias("shift"))


def with_quality(scored: DataFrame, odds: DataFrame) -> DataFrame:
    """``scored`` (site, section, evidence) with ``quality``, the probability that the document is good."""
    return (scored.join(odds, F.col("site").eqNullSafe(F.col("_site")) & F.col("section").eqNullSafe(F.col("_section")), "left")
            .withColumn("quality", 1 / (1 + F.exp(-(F.col("evidence") + F.coalesce("shift", F.lit(0.0))))))
            .drop("_site", "_section", "shift"))


def _scored(docs: DataFrame, evidence: Column, text_col: str, site_col: str, section_col: str) -> DataFrame:
    """Rows (doc, site, section, evidence): ``doc`` holds all columns of the input row."""
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), F.col(text_col).alias("text"),
                       F.col(site_col).alias("site"), F.col(section_col).alias("section"))
    return with_measures(rows, "text").select("doc", "site", "section", evidence.alias("evidence"))


def classify(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             site_col: str = "source", section_col: str = "lang") -> DataFrame:
    """Rows (doc_id, evidence, quality, kept), one per input row.

    ``kept`` is true from a quality of ``MIN_QUALITY``. Null texts count as empty; null sites
    and sections form groups of their own. Ids may be null or repeat.
    """
    evidence = fit_evidence(docs, labels, id_col, text_col)
    narrow = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.col(site_col).alias("site"),
                         F.col(section_col).alias("section"))
    scored = stage(with_measures(narrow, "text").select("doc_id", "site", "section", evidence.alias("evidence")), "evidence")
    return (with_quality(scored, section_odds(scored))
            .select("doc_id", "evidence", "quality", (F.col("quality") >= MIN_QUALITY).alias("kept")))


def keep_good(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
              site_col: str = "source", section_col: str = "lang") -> DataFrame:
    """The rows of ``docs`` that ``classify`` keeps, with all their columns."""
    scored = _scored(docs, fit_evidence(docs, labels, id_col, text_col), text_col, site_col, section_col)
    kept = with_quality(scored, section_odds(scored)).filter(F.col("quality") >= MIN_QUALITY)
    return kept.select("doc.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality and verdict of every document."""
    return classify(table(spark, folder, "documents"), table(spark, folder, "labels"))
