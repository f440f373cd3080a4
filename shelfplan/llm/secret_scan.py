"""Secrets such as keys, tokens and passwords in texts, with false alarms sorted out by a random forest.

Long runs of key-like characters are candidates, and so is whatever is assigned to a credential's
name, however short. What speaks for or against each one is put
in numbers: its length, how often its characters change between lower case, upper case, digits
and signs, how much of it is made of dictionary words, whether it is part of a path or address,
and whether the words around it speak of credentials. A random forest trained on labelled
findings decides. Where no labels are given, findings are labelled whose form or place leaves no
doubt, and the forest carries this over to all others.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfplan.llm.terms import document_frequency
from shelfplan.llm.workspace import stage, table, unused

MIN_PROBABILITY = 0.5
MIN_WORD_DOCS = 3
MAX_PLAIN_CHANGES = 0.4
PLACEHOLDER = "[SECRET]"

# A run of 16 or more key characters with a digit, or of capitals and digits only.
CANDIDATE = r"(?<![A-Za-z0-9+_-])(?:(?=[A-Za-z+_-]*[0-9])[A-Za-z0-9+_-]{16,}|[A-Z0-9]{16,})(?![A-Za-z0-9+_-])"
# The same with the signs of Base64 and of dotted tokens inside; capitals after small letters do for a digit.
WIDE = (r"(?<![A-Za-z0-9+/_.-])(?=[A-Za-z+/_.-]*(?:[0-9]|[a-z][A-Z]))[A-Za-z0-9+/_.-]{15,}[A-Za-z0-9+/_-](?:={1,2}(?![A-Za-z0-9]))?")
# A credential's name with the sign that assigns a value to it, and the value, in quotes or up to the next space.
NAMED = (r"(?i:passw(?:or)?d[a-z0-9_-]{0,40}|passphrase|pwd|secret|token|(?:api|access|private|secret|auth)[ _-]?key|credentials?|auth(?:orization)?)"
         r"[\"']?\s{0,5}(?::=|=>|[=:])\s{0,5}(?:(?i:bearer|basic)\s{1,5})?")
ASSIGNED = NAMED + r"(?:\"[^\"\r\n]+\"|'[^'\r\n]+'|[^\s\"']+)"
MIN_LENGTH = 16
# Forms in which well-known services issue their keys.
ISSUED = r"^(?:AKIA|ASIA)[A-Z0-9]{16}$|^gh[pousr]_[A-Za-z0-9]{36}$|^xox[abprs]-[A-Za-z0-9-]{10,}$|^AIza[A-Za-z0-9_-]{35}$|^sk_live_[A-Za-z0-9]{16,}$"
CREDENTIAL_WORDS = r"(?i)passw|pwd|secret|token|api.?key|access.?key|private.?key|credential|bearer|auth(?!or(?!iz))"
FEATURES = ["length", "changes", "digits", "capitals", "dictionary", "path", "credential_word", "assigned"]


def candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows (doc_id, text_key, word, before, value): each candidate with its word and the two words before it.

    For an assigned value, ``before`` is the name with its sign.
    """
    words = F.split(F.col("text"), r"[\x20\x09-\x0D]+")
    rows = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_key"), F.col(text_col).alias("text"))
    runs = rows.filter(F.col("text").rlike(f"{CANDIDATE}|{WIDE}")).withColumn("words", words)
    places = F.filter(F.transform("words", lambda w, i: F.struct(w.alias("word"), i.alias("at"))),
                      lambda p: (F.length(p["word"]) >= MIN_LENGTH) & p["word"].rlike(f"{CANDIDATE}|{WIDE}"))
    before = F.concat_ws(" ", F.get("words", F.col("at") - 2), F.get("words", F.col("at") - 1))
    found = runs.select("doc_id", "text_key", "words", F.inline(places)).withColumn("before", before)
    all_of = lambda pattern: F.regexp_extract_all("word", F.lit(pattern), F.lit(0))
    found = found.select("doc_id", "text_key", "word", "before", F.explode(F.array_union(all_of(CANDIDATE), all_of(WIDE))).alias("value"))
    named = rows.select("doc_id", "text_key", F.explode(F.regexp_extract_all("text", F.lit(ASSIGNED), F.lit(0))).alias("found"))
    named = named.withColumn("before", F.regexp_extract("found", f"^{NAMED}", 0))
    word = F.expr("substring(found, length(before) + 1)")
    value = F.when(word.rlike("^[\"']"), F.expr("substring(found, length(before) + 2, length(found) - length(before) - 2)"))
    named = named.select("doc_id", "text_key", word.alias("word"), "before", value.otherwise(F.regexp_replace(word, r"[,;.)\]}>]+$", "")).alias("value"))
    return found.unionByName(named.filter("value != ''"))


def _share(value: Column, characters: str) -> Column:
    return F.length(F.regexp_replace(value, f"[^{characters}]+", "")) / F.length(value)


def _in_prose(around: Column) -> Column:
    """Whether the value follows a colon and a space without quotes, as words in a sentence do too."""
    return around.rlike(r":\s+$") & ~F.col("word").rlike("^[\"']")


def with_features(found: DataFrame, docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``found`` with ``FEATURES``. The dictionary is every word of at least three documents of the corpus."""
    parts = F.array_distinct(F.regexp_extract_all(F.lower("value"), F.lit("[a-z]{3,}"), F.lit(0)))
    of_value = found.select("value").distinct().select("value", F.explode(parts).alias("term"))
    known = (document_frequency(docs, of_value.select("term").distinct(), text_col)
             .filter(F.col("n_docs") >= MIN_WORD_DOCS).select("term"))
    covered = of_value.join(known, "term").groupBy("value").agg(F.sum(F.length("term")).alias("covered"))
    kinds = F.lit("value")
    for characters, kind in (("[a-z]+", "a"), ("[A-Z]+", "A"), ("[0-9]+", "0"), ("[^A-Za-z0-9]+", "-")):
        kinds = F.regexp_replace(F.col("value") if kind == "a" else kinds, characters, kind)
    around = F.concat_ws(" ", "before", F.expr("substring_index(word, value, 1)"))
    return found.join(covered, "value", "left").withColumns({
        "length": F.length("value").cast("double"),
        "changes": (F.length(kinds) - 1) / F.length("value"),
        "digits": _share(F.col("value"), "0-9"),
        "capitals": _share(F.col("value"), "A-Z"),
        "dictionary": F.coalesce(F.least(F.col("covered") / F.length("value"), F.lit(1.0)), F.lit(0.0)),
        "path": F.col("word").rlike(r"://|[/\\].*[/\\]|@").cast("double"),
        "credential_word": around.rlike(CREDENTIAL_WORDS).cast("double"),
        "assigned": F.when(around.rlike("[=:>][\"' ]*$|(?i)[=:]\\s*(?:bearer|basic)\\s+$"), F.when(_in_prose(around), 0.5).otherwise(1.0)).otherwise(0.0)}).drop("covered")


def certain_labels(rated: DataFrame) -> DataFrame:
    """The findings whose nature is plain, with ``label`` 1 or 0.

    Keys in a service's own form and values with digits assigned to a credential's name are secrets.
    Numbers, values made of dictionary words, and paths and names whose characters seldom change
    their kind are none, unless a credential's name is beside them. Neither is a common word that
    follows such a name and a colon.
    """
    plain, issued = F.col("changes") < MAX_PLAIN_CHANGES, F.col("value").rlike(ISSUED)
    word = (F.col("assigned") == 0.5) & F.col("value").rlike(r"^\p{L}\p{Ll}*$") & ((F.col("dictionary") >= 0.5) | (F.length("value") < 4))
    secret = issued | ((F.col("credential_word") == 1) & (F.col("assigned") > 0) & (F.col("digits") > 0))
    harmless = word | (F.col("credential_word") == 0) & (~F.col("value").rlike("[A-Za-z]") | (F.col("dictionary") >= 0.5)
                                                         | (plain & ((F.col("path") == 1) | (F.col("digits") == 0)) & ~issued))
    return rated.withColumn("label", F.when(secret, 1.0).when(harmless, 0.0)).filter("label is not null")


def find_secrets(docs: DataFrame, labelled: DataFrame | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows (doc_id, text_key, value, probability, is_secret), one per document and different candidate.

    ``labelled`` holds findings with ``FEATURES`` and a ``label`` of 0 or 1, by default those of
    ``certain_labels``. The forest is trained on all of them: equal ones are one row, weighted by
    their number. Each tree sees every row, since a sample of rows could miss a kind of finding
    that is frequent but always looks the same. With labels of one kind only there is nothing to learn, and every candidate
    gets that label. Null texts have no candidates. ``text_key`` is the hash of the text, by which
    findings meet their texts where ids are null or repeat.
    """
    rated = stage(with_features(stage(candidates(docs, id_col, text_col), "candidates"), docs, text_col), "rated-candidates")
    labelled = certain_labels(rated) if labelled is None else labelled
    training = stage(labelled.groupBy("label", *FEATURES).agg(F.count("*").cast("double").alias("weight")), "labelled-findings")
    kinds = [r.label for r in training.select("label").distinct().limit(2).collect()]
    if len(kinds) == 2:
        features = VectorAssembler(inputCols=FEATURES, outputCol="features")
        forest = RandomForestClassifier(labelCol="label", weightCol="weight", bootstrap=False, numTrees=20, maxDepth=6, seed=7).fit(features.transform(training))
        rated = forest.transform(features.transform(rated)).withColumn("probability", vector_to_array("probability")[1])
    else:
        rated = rated.withColumn("probability", F.lit(kinds[0] if kinds else 1.0))
    return (rated.groupBy("doc_id", "text_key", "value").agg(F.max("probability").alias("probability"))
            .withColumn("is_secret", F.col("probability") >= MIN_PROBABILITY))


def redact_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length_col: str = "n_chars") -> DataFrame:
    """``docs`` with every secret replaced by a placeholder, and its text length, if it has one, brought up to date.

    Values shorter than ``MIN_LENGTH`` are secrets only by their place and are replaced only after a
    credential's name: a short password can be a common word elsewhere.
    """
    key, secrets = unused(docs, "_key"), unused(docs, "_secrets")
    found = find_secrets(docs, id_col=id_col, text_col=text_col).filter("is_secret")
    of_text = found.groupBy(F.col("text_key").alias(key)).agg(F.sort_array(F.collect_set(F.struct(F.length("value").alias("n"), "value")), asc=False).alias(secrets))
    quoted = lambda value: F.concat(F.lit(f"({NAMED}[\"']?)\\Q"), F.replace(value, F.lit("\\E"), F.lit("\\E\\\\E\\Q")), F.lit("\\E(?=[\"'\\s,;.)\\]}>]|$)"))
    clean = F.aggregate(secrets, F.col(text_col), lambda text, secret: F.when(
        secret["n"] >= MIN_LENGTH, F.replace(text, secret["value"], F.lit(PLACEHOLDER))).otherwise(
        F.regexp_replace(text, quoted(secret["value"]), F.lit(f"$1{PLACEHOLDER}"))))
    joined = docs.join(stage(of_text, "secrets"), F.xxhash64(text_col) == F.col(key), "left")
    changed = joined.withColumn(text_col, F.when(F.col(key).isNull(), F.col(text_col)).otherwise(clean))
    if length_col in docs.columns:
        changed = changed.withColumn(length_col, F.when(F.col(key).isNull(), F.col(length_col)).otherwise(F.length(text_col)).cast(docs.schema[length_col].dataType))
    return changed.select(*[F.col(f"`{c}`") for c in docs.columns])


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Every candidate of every document with its verdict; the value itself is only shown as a digest."""
    return find_secrets(table(spark, folder, "documents")).select(
        "doc_id", F.sha2("value", 256).alias("value_sha256"), F.length("value").alias("n_chars"), "probability", "is_secret")
