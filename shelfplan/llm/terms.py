"""Words of a text as terms, and how many documents hold each of a set of terms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Marks that never belong to a term; white space separates terms as well.
MARKS = ".,;:!?()[]{}<>\"'=|/\\"


def split_terms(text: str) -> list[str]:
    """The terms of a text in order, in lower case."""
    return text.lower().translate(str.maketrans(MARKS, " " * len(MARKS))).split()


def terms_of(text: Column) -> Column:
    """The same for a column; may hold an empty term at either end."""
    return F.split(F.translate(F.lower(text), MARKS, " " * len(MARKS)), r"\s+")


def document_frequency(docs: DataFrame, terms: DataFrame, text_col: str = "text", equal_texts_once: bool = False) -> DataFrame:
    """Rows (term, n_docs): in how many rows of ``docs`` each of the distinct ``terms`` occurs.

    All words are counted before the terms are looked up, so that frequent terms cost a row
    for each task and not for each document (Spark would move a semi join before the count). Terms that occur nowhere have no row.
    With ``equal_texts_once``, rows with the same text count as one.
    """
    words = docs.select(F.xxhash64(text_col).alias("text_key"), F.array_distinct(terms_of(F.col(text_col))).alias("words"))
    if equal_texts_once:
        # Joined, the words take half the room on their way between tasks.
        joined = words.groupBy("text_key").agg(F.first(F.concat_ws(" ", "words")).alias("words"))
        words = joined.withColumn("words", F.split("words", " "))
    words = words.select(F.explode("words").alias("term"))
    return words.groupBy("term").agg(F.count("*").alias("n_docs")).join(terms, "term")
