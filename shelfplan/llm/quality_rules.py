"""Rule-based quality filter that judges documents together with their site.

Each text is measured by plain rules: too few words, or too many of its words inside
repeated three-word passages. A site's failure rate is then estimated by shrinking its own
count towards the rate of all sites with a beta prior fitted to them, so a site with few
documents is judged mostly by what is usual and a site with many by its own record.
Documents of sites that mostly fail are dropped as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfplan.llm.workspace import stage, table

# Characters that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = r"\x20\x09-\x0D"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_SITE_FAILURE_RATE = 0.5
MAX_PRIOR_DOCS = 1000.0


def words_of(text: Column) -> Column:
    """The words of a text in order; an empty array for a text without words."""
    return F.filter(F.split(text, f"[{SPACES}]+"), lambda w: w != "")


def count_of(text: Column, characters: str) -> Column:
    """How many characters of ``text`` are in the regular expression's character set ``characters``."""
    return F.length(F.regexp_replace(text, f"[^{characters}]+", ""))


def measure(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the columns n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and base_failed.

    A word counts as repeated if it lies in a three-word window that occurs more than once
    in its text: windows are sorted by their hash, and those with an equal neighbour kept.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    words, windows = F.col("_words"), F.col("_windows")
    window_hashes = F.transform(F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.struct(
        F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("hash"), i.alias("at")))
    repeats = F.filter(windows, lambda w, i: F.coalesce(w["hash"] == F.get(windows, i - 1)["hash"], F.lit(False))
                       | F.coalesce(w["hash"] == F.get(windows, i + 1)["hash"], F.lit(False)))
    positions = F.flatten(F.transform(repeats, lambda w: F.array(w["at"], w["at"] + 1, w["at"] + 2)))
    return (docs.withColumn("_words", words_of(text))
            .withColumn("_lines", F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{SPACES}]")))
            .withColumn("_windows", F.when(F.size(words) >= 3, F.sort_array(window_hashes)))
            .withColumns({
                "n_words": F.size(words).cast("long"),
                "word_chars": (F.length(text) - count_of(text, SPACES)).cast("long"),
                "n_symbols": count_of(text, SYMBOLS).cast("long"),
                "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
                "n_repeat_words": F.coalesce(F.size(F.array_distinct(positions)), F.lit(0)).cast("long")})
            .drop("_words", "_lines", "_windows")
            .withColumn("base_failed", (F.col("n_words") < MIN_WORDS)
                        | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))))


def site_failure_rates(measured: DataFrame, site_col: str = "source") -> DataFrame:
    """Rows (site, n_docs, n_failed, failure_rate) of all sites, the rate shrunk by a fitted beta prior.

    The prior has the mean of all documents; its weight follows from how much the sites'
    own rates vary (method of moments). With one site, or sites that all agree, the weight is
    that of ``MAX_PRIOR_DOCS`` documents.
    """
    sites = (measured.filter(F.col(site_col).isNotNull()).groupBy(F.col(site_col).alias("site"))
             .agg(F.count("*").alias("n_docs"), F.sum(F.col("base_failed").cast("long")).alias("n_failed")))
    rate = F.col("n_failed") / F.col("n_docs")
    mean = F.col("failed") / F.col("docs")
    total = sites.agg(F.sum("n_docs").alias("docs"), F.sum("n_failed").alias("failed"), F.count("*").alias("sites"),
                      F.sum(rate * F.col("n_failed")).alias("squares"))
    spread = F.col("squares") / F.col("docs") - mean * mean
    noise = mean * (1 - mean) * F.col("sites") / F.col("docs")
    weight = F.when(spread > noise, F.least(F.lit(MAX_PRIOR_DOCS), mean * (1 - mean) / (spread - noise)))
    prior = total.select(mean.alias("mean"), F.coalesce(weight, F.lit(MAX_PRIOR_DOCS)).alias("weight"))
    return (sites.crossJoin(F.broadcast(prior))
            .withColumn("failure_rate", (F.col("n_failed") + F.col("mean") * F.col("weight")) / (F.col("n_docs") + F.col("weight")))
            .select("site", "n_docs", "n_failed", "failure_rate"))


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", site_col: str = "source") -> DataFrame:
    """One row per input row: its id, measures, base_failed, site_failure_rate and kept.

    ``kept`` is false where the text fails the rules or its site's shrunk failure rate is over
    ``MAX_SITE_FAILURE_RATE``. A null text counts as empty and fails. A document without a
    site is judged by its text alone, and its rate is null. Ids may be null or repeat.
    """
    plain = docs.select(F.col(id_col).alias("doc_id"), F.col(site_col).alias("site"), F.col(text_col).alias("text"))
    measured = stage(measure(plain).drop("text"), "text-measures")
    rates = site_failure_rates(measured, "site").select("site", F.col("failure_rate").alias("site_failure_rate"))
    return (measured.join(rates, "site", "left")
            .withColumn("kept", ~F.col("base_failed") & (F.coalesce("site_failure_rate", F.lit(0.0)) <= MAX_SITE_FAILURE_RATE))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    "kept", "site_failure_rate"))


def document_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document, judged with its source."""
    return judge(table(spark, folder, "documents"))
