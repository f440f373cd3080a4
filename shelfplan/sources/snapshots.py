"""Stored tables that change part by part, and several of them at once.

A store is a folder with any number of tables. A table is a list of Parquet folders, each with
rows of one part of the table, such as a month. A change writes new folders first and is then published
by one small file, the snapshot, which names the valid folders of all tables in the store. So
readers see a change of several tables whole or not at all, parts that it does not touch keep
their files, and any number of folders is read with one scan.

Small batches add folders. As soon as ``JOINED_AT_ONCE`` folders of a part have the same level, they
are joined into one of the next level: a part never has many folders, and each row is
rewritten only a few times. Folders that no snapshot names any more stay until an operator removes them.
A store takes changes from one job at a time.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfplan.operators.merge import Guard, upsert
from shelfplan.operators.persist import materialize

SNAPSHOT = "_SNAPSHOT."
PART = "_part"
CHANGED_IN = "_changed_in"
WHOLE = "all"
OWN_PARTS = object()
JOINED_AT_ONCE = 16


@dataclass
class Snapshot:
    """The folders (level, path) of each part of each table, the tables' columns, and the last batch of each stream."""

    parts: dict[str, dict[str, list[list]]] = field(default_factory=dict)
    columns: dict[str, dict] = field(default_factory=dict)
    batches: dict[str, int] = field(default_factory=dict)


@dataclass
class Written:
    """New folders of a table that no snapshot names yet."""

    table: str
    rows: DataFrame
    folders: dict[str, str]
    replaced: set[str] | None


def _hadoop(spark: SparkSession, path: str):
    path_class = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return path_class(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path_class


def _names(spark: SparkSession, folder: str) -> list[str]:
    fs, path = _hadoop(spark, folder)
    return [f.getPath().getName() for f in fs.listStatus(path(folder))] if fs.exists(path(folder)) else []


def snapshot(spark: SparkSession, store: str) -> Snapshot:
    """The newest snapshot; an empty one for a new store."""
    published = max((n for n in _names(spark, store) if n.startswith(SNAPSHOT)), default=None)
    if published is None:
        return Snapshot()
    fs, path = _hadoop(spark, store)
    stream = fs.open(path(f"{store}/{published}"))
    try:
        return Snapshot(**json.loads(bytes(stream.readAllBytes())))
    finally:
        stream.close()


def _publish(spark: SparkSession, store: str, new: Snapshot) -> None:
    fs, path = _hadoop(spark, store)
    name = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    hidden = path(f"{store}/._publishing.{name}")
    out = fs.create(hidden, False)
    try:
        out.write(bytearray(json.dumps(new.__dict__).encode()))
    finally:
        out.close()
    if not fs.rename(hidden, path(f"{store}/{SNAPSHOT}{name}")):
        raise OSError(f"could not publish a snapshot in {store}")


def _scan(spark: SparkSession, store: str, folders: Iterable[str], columns: StructType) -> DataFrame:
    paths = [f"{store}/{f}" for f in folders]
    if not paths:
        return spark.createDataFrame([], columns)
    return spark.read.schema(columns).option("recursiveFileLookup", "true").parquet(*paths)


def read(spark: SparkSession, store: str, table: str, parts: Iterable[str] | None = None, marked: bool = False) -> DataFrame | None:
    """The rows of a table, or of some of its parts only; None if there is no such table.

    With ``marked``, merged tables keep the column that names the change which last altered a row.
    """
    now = snapshot(spark, store)
    if table not in now.parts:
        return None
    wanted = now.parts[table] if parts is None else [p for p in parts if p in now.parts[table]]
    folders = [f for p in wanted for _, f in now.parts[table][p]]
    rows = _scan(spark, store, folders, StructType.fromJson(now.columns[table]))
    return rows if marked else rows.drop(CHANGED_IN)


def part_of(column: Column | str | None) -> Column:
    """The name of a row's part from a date or code; all rows are one part without a column."""
    return F.lit(WHOLE) if column is None else F.coalesce((F.col(column) if isinstance(column, str) else column).cast("string"), F.lit("none"))


def month_part(column: str) -> Column:
    return F.date_format(F.col(column), "yyyy-MM")


def write(rows: DataFrame, store: str, table: str, part: Column | str | None = None,
          replaced: Iterable[str] | object | None = ()) -> Written:
    """Write rows for a table without showing them yet.

    Once published they are added to the table and take the place of the parts ``replaced``: OWN_PARTS are those
    that the rows fall into, None the whole table.
    """
    spark = rows.sparkSession
    folder = f"{table}/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    dealt = rows.withColumn(PART, part_of(part)).hint("rebalance", F.col(PART))
    dealt.write.partitionBy(PART).parquet(f"{store}/{folder}")
    folders = {n.split("=", 1)[1]: f"{folder}/{n}" for n in _names(spark, f"{store}/{folder}") if n.startswith(PART + "=")}
    gone = None if replaced is None else set(folders if replaced is OWN_PARTS else replaced)
    return Written(table, _scan(spark, store, folders.values(), rows.schema), folders, gone)


def publish(spark: SparkSession, store: str, *changes: Written, batch: tuple[str, int] | None = None) -> None:
    """Make written changes valid, all at once; ``batch`` notes the number of a stream's batch with them."""
    now = snapshot(spark, store)
    for change in changes:
        old = {} if change.replaced is None else now.parts.get(change.table, {})
        parts = {p: f for p, f in old.items() if p not in change.replaced} if old else {}
        for part, folder in change.folders.items():
            parts[part] = [*parts.get(part, []), [0, folder]]
        now.parts[change.table] = parts
        now.columns[change.table] = change.rows.schema.jsonValue()
    if batch:
        now.batches[batch[0]] = batch[1]
    _publish(spark, store, now)


def reshape(spark: SparkSession, store: str, table: str, columns: Sequence[Column | str], part: Column | str | None = None) -> None:
    """Give a table new columns, made from its old ones; every row stays.

    ``part`` is taken from the new columns. Readers see the old table until all of the new one is written.
    """
    publish(spark, store, write(read(spark, store, table).select(*columns), store, table, part, replaced=None))


def add_batch(rows: DataFrame, store: str, table: str, batch_id: int, part: Column | str | None = None,
              combine: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> None:
    """Add a micro-batch of a stream to a table, once: a batch that is replayed after a restart changes nothing.

    ``combine`` may shrink the rows of joined folders, as sums of sums or newest rows of newest rows do.
    """
    spark = rows.sparkSession
    if snapshot(spark, store).batches.get(table, -1) >= batch_id:
        return
    publish(spark, store, write(rows, store, table, part), batch=(table, batch_id))
    join_folders(spark, store, table, combine)


def join_folders(spark: SparkSession, store: str, table: str, combine: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> None:
    """Join small folders of the same part and level until no part has many of them."""
    now = snapshot(spark, store)
    columns = StructType.fromJson(now.columns[table])
    joined = False
    for part, folders in now.parts[table].items():
        level = 0
        while level <= max(n for n, _ in folders):
            some = [f for n, f in folders if n == level]
            if len(some) >= JOINED_AT_ONCE:
                folder = f"{table}/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
                rows = combine(_scan(spark, store, some, columns)).select(*columns.names)
                rows.hint("rebalance").write.parquet(f"{store}/{folder}")
                folders[:] = [[n, f] for n, f in folders if n != level] + [[level + 1, folder]]
                joined = True
            level += 1
    if joined:
        _publish(spark, store, now)


def merge(new: DataFrame, store: str, table: str, keys: Sequence[str], guard: Guard | None = None,
          part: Column | str | None = None, **options) -> tuple[Written | None, DataFrame]:
    """Merge rows by key into the parts of a table that they fall into: what to publish, and the rows inserted or changed.

    The part of a row has to follow from its key. ``guard`` and further options are those of ``upsert``. Merged rows are
    written once, each with the name of the change that last altered it. There is nothing to publish if no row changes.
    """
    spark, change = new.sparkSession, uuid.uuid4().hex
    new = materialize(new.withColumn(CHANGED_IN, F.lit(change)))
    touched = [r[0] for r in new.select(part_of(part)).distinct().collect()]
    stored = read(spark, store, table, touched, marked=True)
    merged = new
    if stored is not None:
        options["set_exprs"] = {**options.get("set_exprs", {}), CHANGED_IN: lambda t, s: F.lit(change)}
        values = [c for c in new.columns if c not in [*keys, CHANGED_IN]]
        merged = upsert(stored, new, keys, guard, update_columns=values, **options).table
    written = write(merged, store, table, part, touched)
    changed = written.rows.filter(F.col(CHANGED_IN) == change).drop(CHANGED_IN)
    return (written if stored is None or not changed.isEmpty() else None), changed
