"""First rows of new tables from JSON seed files.

A seed file holds one record or a list of records. Values are read as text and cast to
the declared column types, so numbers and times keep their full precision.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfplan.sources import store


def read_seeds(spark: SparkSession, path: str, columns: str) -> DataFrame:
    """All records of the files below ``path`` with the declared ``columns`` (``name type, ...``).

    A column that a record lacks is null, and so is the text ``null``; other text stays as it is.
    A value that does not fit its column's type stops the job.
    """
    declared = StructType.fromDDL(columns)
    texts = ", ".join(f"`{c.name}` string" for c in declared)
    records = (spark.read.schema(texts).option("multiLine", True).option("recursiveFileLookup", True)
               .option("mode", "FAILFAST").json(path))
    return records.select(*[F.nullif(F.col(f"`{c.name}`"), F.lit("null")).cast(c.dataType).alias(c.name) for c in declared])


def seed_table(spark: SparkSession, path: str, columns: str, table_dir: str) -> DataFrame:
    """The stored table, filled from the seed files if it does not exist yet."""
    if store.current_version(spark, table_dir) is None:
        store.write_version(read_seeds(spark, path, columns), table_dir)
    return store.read_table(spark, table_dir)
