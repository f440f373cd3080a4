"""From raw documents to training tokens.

Each stage takes the documents that the stage before it kept and returns those that it keeps,
with the same columns; the last returns the tokens of each document. ``run`` applies all stages
to the documents of a folder and writes what each returns below the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfplan.llm import bpe, decontaminate, quality_classifier, secret_scan, simhash
from shelfplan.llm.workspace import stage, table


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality_classifier.keep_good(docs, table(spark, folder, "labels"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without any benchmark item."""
    return decontaminate.drop_contaminated(docs, decontaminate.question_and_answer(table(spark, folder, "benchmark")))


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with secrets in their texts replaced by a placeholder."""
    return secret_scan.redact_secrets(docs)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, with digests of the ids and of the text that they decode to."""
    # The workers of the earlier stages still hold memory, so these get less than those of a job of its own.
    return bpe.with_digests(bpe.encode_documents(docs, words_kept=200_000, slice_bytes=1 << 20))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark items", drop_benchmark_items),
    ("secrets", redact_secrets),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The tokens of all documents that every stage keeps."""
    docs = table(spark, folder, "documents")
    for name, function in STAGES:
        docs = stage(function(spark, docs, folder), name.replace(" ", "-"))
    return docs
