"""Landing of pipe-separated text extracts.

The source systems deliver UTF-8 files with ``|`` between fields, plain or
compressed (gzip, bzip2: Spark picks the codec from the file name). Every
field is read as text with the declared column list; cleaning and typing
happen in later steps so that the file as received stays untouched.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfplan.functions.clean import clean_field


def text_schema(columns: Sequence[str]) -> str:
    return ", ".join(f"`{c}` string" for c in columns)


def read_extract(spark: SparkSession, path: str, columns: Sequence[str], sep: str = "|") -> DataFrame:
    """Read delimited extract files with an all-text schema (no inference, no header)."""
    return (spark.read.schema(text_schema(columns)).option("sep", sep).option("header", "false")
            .option("quote", "\u0000").option("mode", "PERMISSIVE").option("encoding", "UTF-8").csv(path))


def clean_extract(df: DataFrame) -> DataFrame:
    """Clean every field (drop '"', ',' to '_', trim) and drop records that are blank throughout.

    Repeated rows stay repeated; nulls stay null.
    """
    cleaned = df.select(*[clean_field(F.col(f"`{c}`")).alias(c) for c in df.columns])
    non_blank = F.lit(False)
    for c in cleaned.columns:
        non_blank = non_blank | (F.coalesce(F.col(f"`{c}`"), F.lit("")) != "")
    return cleaned.filter(non_blank)


def land_extract(spark: SparkSession, path: str, columns: Sequence[str], out: str, sep: str = "|") -> DataFrame:
    """Read, clean and write one extract as the landed table; returns the cleaned rows."""
    rows = clean_extract(read_extract(spark, path, columns, sep))
    rows.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)
