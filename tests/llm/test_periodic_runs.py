"""Periodic runs against an exhaustive search over all periods."""

from __future__ import annotations

import hashlib
import random

from shelfplan.llm.periodic_runs import collapse_repeats, find_runs, with_strongest_run


def every_run(words):
    found, n = [], len(words)
    for q in range(1, n):
        i = 0
        while i < n - q:
            start = i
            while i < n - q and words[i] == words[i + q]:
                i += 1
            length = i - start + q
            if i > start and length >= max(24, 3 * q) and not any(
                    all(words[k] == words[k + d] for k in range(start, start + length - d)) for d in range(1, q)):
                found.append((start, length, q))
            i += i == start
    return sorted(found, key=lambda r: (r[0], r[2]))


def some_words(chance):
    """Made-up words with nested and neighbouring repeats."""
    words, size = [], chance.randint(0, 150)
    while len(words) < size:
        kind = chance.random()
        if kind < 0.5:
            words += chance.choices("ab", k=chance.randint(1, 9)) * chance.randint(1, 12)
        elif kind < 0.6 and words:
            start = chance.randrange(len(words))
            words += words[start:start + chance.randint(1, 60)]
        else:
            words += chance.choices("abcdefgh", k=chance.randint(1, 20))
    return words


def test_same_runs_as_an_exhaustive_search():
    chance, total = random.Random(2), 0
    for _ in range(800):
        words = [w.encode() for w in some_words(chance)]
        want = every_run(words)
        assert find_runs(words) == want
        total += len(want)
    assert total > 300


def test_documents_and_digests(make_docs):
    chance = random.Random(3)
    texts = [" ".join(some_words(chance)) for _ in range(60)] + ["no " * 30 + "  end", " a\tb\n" * 20]
    docs = make_docs(texts)
    collapsed = {r.doc_id: r for r in collapse_repeats(docs).collect()}
    digests = {r.doc_id: r for r in with_strongest_run(collapse_repeats(docs)).collect()}
    for i, text in enumerate(texts):
        words = text.encode().split()
        runs = every_run(words)
        dropped = {k for start, length, q in runs for k in range(start + q, start + length)}
        kept = b" ".join(w for k, w in enumerate(words) if k not in dropped)
        assert [tuple(r) for r in collapsed[i].runs] == runs and collapsed[i].collapsed.encode() == kept
        best = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=(None,) * 3)
        lines = "".join(f"{s},{n},{q}\n" for s, n, q in runs)
        assert tuple(digests[i]) == (
            i, len(runs), *best, 1000 * best[1] // best[2] if runs else None,
            hashlib.sha256(lines.encode()).hexdigest(), hashlib.sha256(kept).hexdigest())


def test_odd_documents(odd_docs):
    found = collapse_repeats(odd_docs).collect()
    assert len(found) == odd_docs.count()
    assert sorted(r.collapsed for r in found if r.runs) == ["a b"]
    assert collapse_repeats(odd_docs.limit(0)).count() == 0
