"""SimHash groups and connected components against brute force."""

from __future__ import annotations

import random
import re

import xxhash

from shelfplan.llm import simhash
from shelfplan.llm.components import connected_components


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    parts = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or [" ".join(words)]
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(points, linked):
    """Smallest member reachable from each of ``points`` {id: value}."""
    group = {i: i for i in points}
    changed = True
    while changed:
        changed = False
        for a in points:
            for b in points:
                if group[b] < group[a] and linked(points[a], points[b]):
                    group[a], changed = group[b], True
    return group


def test_groups_match_brute_force(make_docs, prose):
    chance = random.Random(1)
    texts = [prose(chance.choice([3, 40, 300])) for _ in range(60)]
    for k in range(60):
        words = chance.choice(texts[:30]).split()
        words[chance.randrange(len(words))] = "Changed"
        texts.append(" ".join(words) if k % 3 else chance.choice(texts[:30]))
    texts += [None, "", " \n", "One two", "ONE\ttwo"]
    want = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    groups = plain_groups(want, lambda a, b: bin(a ^ b).count("1") <= 2)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicate_groups(make_docs(texts)).collect()}
    assert got == {i: (f"{want[i]:016x}", groups[i]) for i in want}
    assert len(set(groups.values())) < len(texts) - 20


def test_all_pairs_within_two_bits_are_found(spark):
    chance = random.Random(2)
    start = [chance.getrandbits(64) for _ in range(40)]
    near = [x ^ sum({1 << chance.randrange(64) for _ in range(n)}) for x in start for n in (1, 2, 3)]
    signed = sorted({x - (1 << 64) if x >> 63 else x for x in start + near})
    want = {(b, a) for k, a in enumerate(signed) for b in signed[k + 1:] if bin((a ^ b) & (1 << 64) - 1).count("1") <= 2}
    got = {(r.u, r.v) for r in simhash.near_pairs(spark.createDataFrame([(x,) for x in signed], "fp long")).collect()}
    assert got == want and len(want) >= 80


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, k) for k in range(20, 60)] + [(3, 3), (1, 2), (2, 1), (None, 5), (58, 1)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "u long, v long")).collect()}
    assert got == {**{i: 100 for i in range(101, 161)}, **{k: 1 for k in [2, 7, *range(20, 60)]}}
    assert connected_components(spark.createDataFrame([], "u long, v long")).count() == 0


def test_odd_rows_and_kept_documents(odd_docs, make_docs):
    assert simhash.near_duplicate_groups(odd_docs).count() == odd_docs.count()
    kept = simhash.drop_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    texts = [r.text for r in kept.collect()]
    assert texts.count("same text again") == 1 and None in texts
    assert simhash.near_duplicate_groups(make_docs(["x"]).limit(0)).count() == 0


def test_one_row_of_each_group_stays_whatever_its_id(make_docs, prose):
    a, b, c, d = (prose(80) for _ in range(4))
    docs = make_docs([a, a, b, b, c, a, d, d], [1, 1, None, None, 5, 7, 7, 8])
    assert sorted(r.text for r in simhash.drop_near_duplicates(docs).collect()) == sorted([a, b, c, d])
