"""Conversation repair against a search over all edits; all turns are made up for these tests."""

from __future__ import annotations

import hashlib
import heapq
import random
from collections import defaultdict

import pytest

from shelfplan.llm import conversations

AFTER = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (3, "u"): 2, (2, "a"): 3}


def cheapest(turns):
    """Cost and edits by a shortest-path search over (turn, state); ties go to the first string."""
    heap, best = [(0, "", 0, 0)], {}
    while heap:
        cost, edits, i, state = heapq.heappop(heap)
        if i == len(turns) and state in (0, 3):
            return cost, edits
        role, fault = turns[i] if i < len(turns) else ("", "")
        steps = [(2, "I", i, AFTER[state, r]) for r in "ua" if (state, r) in AFTER]
        if i < len(turns):
            steps.append((3, "D", i + 1, state))
            if fault not in "bd":
                unfinished = fault == "t"
                steps += [(2 + unfinished, "R", i + 1, AFTER[state, r]) for r in "ua" if (state, r) in AFTER]
                steps += [(unfinished, "K", i + 1, AFTER[state, role])] if (state, role) in AFTER else []
        for more, edit, *place in steps:
            found = (cost + more, edits + edit)
            if found < best.get(tuple(place), (1 << 30, "")):
                best[tuple(place)] = found
                heapq.heappush(heap, (*found, *place))


def test_cost_and_edits_are_those_of_an_exhaustive_search():
    chance = random.Random(4)
    for _ in range(3_000):
        turns = [(chance.choice("suaua-"), chance.choice("....tbd")) for _ in range(chance.randint(0, 14))]
        *_, cost, edits = conversations.repair_letters("".join(r + f for r, f in turns))
        assert (cost, edits) == cheapest(turns)


def report_of(rows):
    """The expected report, from rows (conv_id, turn, role, text)."""
    by_id = defaultdict(list)
    for conv_id, turn, role, text in rows:
        by_id[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    for conv_id, turns in by_id.items():
        turns, seen, letters = sorted(turns), set(), []
        for _, _, role, text in turns:
            end = text.rstrip(conversations.WHITE)[-1:]
            letters.append((role[:1] or "-", "b" if not end else "d" if (role, text) in seen else "." if end in ".!?" else "t"))
            seen.add((role, text))
        cost, edits = cheapest(letters)
        lines, last, rest = [], "a", iter(turns)
        for edit in edits:
            role, text = next(rest)[2:] if edit != "I" else ("", "")
            if edit != "D":
                role = role if edit == "K" else "assistant" if last == "u" else "user"
                lines.append((role, text))
                last = role[0]
        numbers = {t[1] for t in turns if t[0]}
        faults = [f for _, f in letters]
        yield (conv_id, max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
               faults.count("b"), faults.count("d"), faults.count("t"),
               sum(a + b not in ("su", "ua", "au") for (a, _), (b, _) in zip(letters, letters[1:])), cost, edits), lines


@pytest.fixture(scope="module")
def rows():
    chance = random.Random(6)
    texts = ["Yes.", "Well", "", " \n", None, "Is it?", "Fine! \t", "Go on.", "ß 🙂", "x" * 20_000 + "."]
    rows = [(c, chance.choice([None, *range(9)]), chance.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None]),
             chance.choice(texts)) for c in [None, *range(40)] for _ in range(chance.randint(1, 14))]
    return rows + [(100, t, ("user", "assistant")[t % 2], f"Turn {t}.") for t in range(500) if t % 7] + rows[:30] + [(101, None, None, None)]


@pytest.fixture(scope="module")
def turns(spark, rows):
    schema = "conv_id long, turn long, role string, text string, letters string, edits string, place int"
    return spark.createDataFrame([(*r, "l", "e", 1) for r in rows], schema).repartition(5)


@pytest.mark.parametrize("part_log2", [16, 3])
def test_report_and_turns(turns, rows, monkeypatch, part_log2):
    monkeypatch.setattr(conversations, "PART_TURNS_LOG2", part_log2)
    want = list(report_of(rows))
    found = {tuple(r) for r in conversations.repair_report(turns).collect()}
    assert found == {(*r, hashlib.sha256("\n".join(map(":".join, lines)).encode()).hexdigest()) for r, lines in want}
    repaired = {tuple(r) for r in conversations.repaired_turns(turns).collect()}
    assert repaired == {(r[0], n, *line) for r, lines in want for n, line in enumerate(lines)}


def test_empty_table(turns):
    assert conversations.repair_report(turns.limit(0)).count() == 0
    assert conversations.repaired_turns(turns.limit(0)).count() == 0
