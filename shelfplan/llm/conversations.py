"""Repair of conversations whose turns are missing, repeated, empty, cut short or out of turn.

A sound conversation is an optional system turn followed by pairs of a user's and an
assistant's turn, or empty. Each turn may be kept, given the other role or deleted, and empty
turns may be inserted; the cheapest edits are wanted, and of several the first in
alphabetical order.

What remains to be paid from some turn on depends on the role that came before: four costs, of
which only the differences matter, and few such vectors exist. For every block of four kinds of
turns and every vector behind it, a table holds the vector before it (the method of the Four
Russians). A conversation is walked block by block from its end through that table; then each
block is expanded backward to the costs at each of its turns, which tell the edits from the front.

A conversation may be very long. Its turns are sorted together with all others and reach its
task as two letters each; its texts stream through one task in order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfplan.llm.slices import text_slices
from shelfplan.llm.workspace import stage
from shelfplan.session import ship_package

WHITE = " \t\n\x0b\f\r"
BLOCK = 4
DELETE, INSERT, REROLE, UNFINISHED = 3, 2, 2, 1
# After which roles (none yet, system, user, assistant) a role may follow; the state is then that of the role.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}, "": {}}
NEXT = [USER, USER, ASSISTANT, USER]
AT_END = ["", "II", "I", ""]
# The kinds of turns: role and whether it is cut short; the last is a turn that has to go.
KINDS = [(role, unfinished) for role in FOLLOWS for unfinished in (0, UNFINISHED)] + [None]
GONE = len(KINDS) - 1
PART_TURNS_LOG2 = 16
ROWS_AT_ONCE = 1_000


def _options(kind: int, after: tuple[int, ...], state: int, now: list[int]) -> list[tuple[int, str, int]]:
    """What each edit in ``state`` costs up to the end: rows (cost, edit, next state), by edit."""
    options = [(DELETE + after[state], "D", state), (INSERT + now[NEXT[state]], "I", NEXT[state])]
    if kind != GONE:
        role, unfinished = KINDS[kind]
        if state in FOLLOWS[role]:
            options.append((unfinished + after[FOLLOWS[role][state]], "K", FOLLOWS[role][state]))
        options.append((REROLE + unfinished + after[NEXT[state]], "R", NEXT[state]))
    return options


class CostTables:
    """Normalised cost vectors and how each kind of turn, and each block of turns, leads from one to another."""

    def __init__(self):
        self.vectors = [tuple(INSERT * len(i) for i in AT_END)]
        known = {self.vectors[0]: 0}
        before, paid, self.moves = [], [], {}
        for v, after in enumerate(self.vectors):
            row = []
            for kind in range(len(KINDS)):
                now = [DELETE + c for c in after]
                for _ in now:
                    now = [min(_options(kind, after, s, now))[0] for s in range(4)]
                for s in range(4):
                    self.moves[kind, v, s] = next((e, t) for cost, e, t in _options(kind, after, s, now) if cost == now[s])
                least = min(now)
                vector = tuple(c - least for c in now)
                if vector not in known:
                    known[vector] = len(self.vectors)
                    self.vectors.append(vector)
                row.append((known[vector], least))
            before.append([r[0] for r in row])
            paid.append([r[1] for r in row])
        one_before, one_paid = np.array(before).T, np.array(paid).T
        self.before, self.paid = one_before.tolist(), one_paid.tolist()
        block_before, block_paid = one_before, one_paid
        for _ in range(BLOCK - 1):
            block_paid = (block_paid + one_paid[:, block_before]).reshape(-1, len(self.vectors))
            block_before = one_before[:, block_before].reshape(-1, len(self.vectors))
        self.block_before, self.block_paid = block_before.tolist(), block_paid.tolist()
        self.expanded: dict[tuple, tuple[str, int]] = {}

    def expand(self, kinds: tuple[int, ...], behind: int, state: int) -> tuple[str, int]:
        """The edits of a few turns in front of the vector ``behind``, and the state after them."""
        if (found := self.expanded.get((kinds, behind, state))) is None:
            vectors = [behind]
            for kind in kinds[:0:-1]:
                vectors.append(self.before[kind][vectors[-1]])
            edits, now = [], state
            for kind, after in zip(kinds, vectors[::-1]):
                edit = "I"
                while edit == "I":
                    edit, now = self.moves[kind, after, now]
                    edits.append(edit)
            found = self.expanded[kinds, behind, state] = "".join(edits), now
        return found

    def repair(self, kinds: list[int]) -> tuple[int, str]:
        """Cost and edits of a conversation."""
        odd = len(kinds) % BLOCK
        blocks = [tuple(kinds[i:i + BLOCK]) for i in range(odd, len(kinds), BLOCK)]
        vector, cost, behind = 0, 0, []
        for block in reversed(blocks):
            behind.append(vector)
            number = 0
            for kind in block:
                number = number * len(KINDS) + kind
            cost += self.block_paid[number][vector]
            vector = self.block_before[number][vector]
        if odd:
            blocks.insert(0, tuple(kinds[:odd]))
            behind.append(vector)
            for kind in reversed(blocks[0]):
                cost += self.paid[kind][vector]
                vector = self.before[kind][vector]
        cost += self.vectors[vector][START]
        edits, state = [], START
        for block, after in zip(blocks, reversed(behind)):
            some, state = self.expand(block, after, state)
            edits.append(some)
        return cost, "".join(edits) + AT_END[state]


@cache
def cost_tables() -> CostTables:
    return CostTables()


# Faults by letter: none, blank, duplicate, cut short.
KIND_OF = {role + fault: KINDS.index((role, UNFINISHED * (fault == "t"))) for role in "sua" for fault in ".t"}
OTHER_KIND = {".": KINDS.index(("", 0)), "t": KINDS.index(("", UNFINISHED)), "b": GONE, "d": GONE}
LEGAL = {"su", "ua", "au"}


def repair_letters(letters: str) -> tuple[int, int, int, int, int, str]:
    """Blank, duplicate, unfinished and illegally placed turns, cost and edits; two letters a turn: role and fault."""
    roles, faults = letters[::2], letters[1::2]
    turns = [letters[i:i + 2] for i in range(0, len(letters), 2)]
    cost, edits = cost_tables().repair([KIND_OF[t] if t in KIND_OF else OTHER_KIND[t[1]] for t in turns])
    illegal = sum(a + b not in LEGAL for a, b in zip(roles, roles[1:]))
    return faults.count("b"), faults.count("d"), faults.count("t"), illegal, cost, edits


ORDER = ["turn", "role", "head", "text_key"]


def _with_order(turns: DataFrame) -> DataFrame:
    """Turns of one number follow each other by role, the start of their text and a digest of it."""
    return turns.withColumn("head", F.left("text", F.lit(40))).withColumn("text_key", F.unhex(F.md5(F.col("text").cast("binary"))))


def turn_letters(turns: DataFrame) -> DataFrame:
    """Rows (conv_id, letters): role and fault of every turn in order."""
    trimmed = F.rtrim("text", F.lit(WHITE))
    fault = F.when(trimmed == "", "b").when(F.right(trimmed, F.lit(1)).isin(".", "!", "?"), ".").otherwise("t")
    initial = F.when(F.col("role") == "", "-").otherwise(F.left("role", F.lit(1)))
    # Equal turns of one number are one row from here on.
    several = (_with_order(turns).withColumn("fault", fault).withColumn("initial", initial)
               .groupBy("conv_id", *ORDER, "initial", "fault").agg(F.count("*").cast("int").alias("copies")))
    first = several.groupBy("conv_id", "role", "text_key").agg(F.min(F.struct("turn")).alias("first"))
    a, b = several.alias("a"), first.select("conv_id", "role", "text_key", "first.turn").withColumn("is_first", F.lit(True)).alias("b")
    same = [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in ("conv_id", "role", "text_key", "turn")]
    marked = a.join(b, same[0] & same[1] & same[2] & same[3], "left").select("a.*", "is_first")
    again = F.when(F.col("fault") == "b", "b").otherwise("d")
    letters = F.concat("initial", F.when(F.col("is_first"), F.col("fault")).otherwise(again),
                       F.repeat(F.concat("initial", again), F.col("copies") - 1))
    placed = (marked.select("conv_id", *ORDER, letters.alias("letters")).orderBy("conv_id", *ORDER)
              .select("conv_id", "letters", F.monotonically_increasing_id().alias("place")))

    def joined(rows: DataFrame, *keys) -> DataFrame:
        in_order = F.array_sort(F.collect_list(F.struct("place", "letters")))
        return rows.groupBy(*keys).agg(F.min("place").alias("place"), F.array_join(in_order.letters, "").alias("letters"))

    parts = joined(placed, "conv_id", F.shiftright("place", PART_TURNS_LOG2).alias("part"))
    return joined(parts, "conv_id").select("conv_id", "letters")


def edit_scripts(turns: DataFrame) -> DataFrame:
    """Rows (conv_id, blank, duplicate, truncated, illegal, cost, edits), one per conversation."""
    ship_package(turns.sparkSession)

    def scripts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(zip(*map(repair_letters, batch.column(1).to_pylist()))) or [()] * 6
            columns = [pa.array(c, pa.int64()) for c in found[:5]] + [pa.array(found[5], pa.string())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *columns], ["conv_id", "blank", "duplicate", "truncated", "illegal", "cost", "edits"])

    kind = dict(turns.dtypes)["conv_id"]
    return turn_letters(turns).mapInArrow(scripts, f"conv_id {kind}, blank long, duplicate long, truncated long, illegal long, "
                                                   "cost long, edits string")


def _edited(rows: Iterable[tuple]) -> Iterator[tuple]:
    """Turns (conv_id, position, role, text) after the edits.

    ``rows`` are (conv_id, edits, role, text); the edits of a conversation come in a row before its turns.
    """
    conversation, edits, state, position = None, iter(()), START, 0

    def added(text: str) -> tuple:
        nonlocal state, position
        state, position = NEXT[state], position + 1
        return conversation, position - 1, "user" if state == USER else "assistant", text

    for conv_id, script, role, text in rows:
        if script is not None:
            yield from (added("") for _ in edits)
            conversation, edits, state, position = conv_id, iter(script), START, 0
            continue
        while (edit := next(edits)) == "I":
            yield added("")
        if edit == "R":
            yield added(text)
        elif edit == "K":
            state, position = FOLLOWS[role[0]][state], position + 1
            yield conversation, position - 1, role, text
    yield from (added("") for _ in edits)


def _digests(turns: Iterable[tuple]) -> Iterator[tuple]:
    """Rows (conv_id, digest) of the lines ``role:text`` of each conversation."""
    conversation, digest = None, None
    for conv_id, position, role, text in turns:
        if position == 0:
            if digest:
                yield conversation, digest.hexdigest()
            conversation, digest = conv_id, hashlib.sha256()
        digest.update(f"{chr(10) if position else ''}{role}:{text}".encode())
    if digest:
        yield conversation, digest.hexdigest()


def _over_edited(turns: DataFrame, scripts: DataFrame, result: Callable, schema: str) -> DataFrame:
    """``result`` over the edited turns of each task, where conversations come whole and in order."""
    ship_package(turns.sparkSession)
    kind, null = dict(turns.dtypes), F.lit(None).cast("string")
    rows = (turns.select("conv_id", null.alias("edits"), "turn", "role", "text")
            .union(scripts.select("conv_id", "edits", F.lit(None).cast(kind["turn"]), null, null)))
    ordered = (_with_order(rows.repartition("conv_id")).withColumn("is_turn", F.col("edits").isNull())
               .sortWithinPartitions("conv_id", "is_turn", *ORDER).select("conv_id", "edits", "role", "text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        id_type = pa.null()

        def rows() -> Iterator[tuple]:
            nonlocal id_type
            for batch in text_slices(batches, 3):
                id_type = batch.column(0).type
                yield from zip(*(c.to_pylist() for c in batch.columns))

        found = result(_edited(rows()))
        while some := list(islice(found, ROWS_AT_ONCE)):
            ids, *others = zip(*some)
            yield pa.RecordBatch.from_arrays([pa.array(ids, id_type), *map(pa.array, others)],
                                             ["conv_id", *(f.split()[0] for f in schema.split(", "))])

    return ordered.mapInArrow(run, f"conv_id {kind['conv_id']}, {schema}")


def _filled(turns: DataFrame) -> DataFrame:
    return turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def repaired_turns(turns: DataFrame) -> DataFrame:
    """Rows (conv_id, position, role, text): the turns of each conversation after the cheapest edits, counted from 0.

    ``turns`` has the columns conv_id, turn, role and text; others are not read. A null role or text
    counts as empty, a null turn comes first, and rows with a null conv_id are one conversation. Turns that
    are blank or repeat the role and text of an earlier one go. A conversation without sound turns has no row.
    """
    turns = _filled(turns)
    return _over_edited(turns, edit_scripts(turns), iter, "position bigint, role string, text string")


def repair_report(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the cost and letters of the cheapest edits and a digest of the repaired turns.

    Columns: conv_id, gaps (numbers missing between the first and last turn), blank, duplicate, truncated,
    illegal (neighbouring turns whose roles may not follow each other), cost, audit (D delete, I insert,
    K keep, R other role) and repaired_sha256, of the lines ``role:text``. Nulls count as in ``repaired_turns``.
    """
    turns = _filled(turns)
    scripts = stage(edit_scripts(turns), "edit-scripts")
    digests = _over_edited(turns, scripts, _digests, "repaired_sha256 string")
    numbers = turns.groupBy("conv_id", "turn").count().groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).cast("long").alias("gaps"))
    same = lambda a, b: a.conv_id.eqNullSafe(b.conv_id)
    return (numbers.join(scripts, same(numbers, scripts)).join(digests, same(numbers, digests), "left").select(
        numbers.conv_id, "gaps", "blank", "duplicate", "truncated", "illegal", "cost", F.col("edits").alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256")))
