"""Quality rules against brute force, and the classifier on held-out documents."""

from __future__ import annotations

import re
from collections import Counter

from shelfplan.llm import quality_classifier, quality_rules


def plain_measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = list(zip(words, words[1:], words[2:]))
    seen = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated), failed


def test_measures_match_brute_force(make_docs, odd_docs, prose):
    texts = [prose(60), prose(20) + "\n" + prose(40), "a b c d " * 30, "x y\nx y\n\n \n#|x* y", prose(100) + " a a a a a", "🙂 é\x0bß\u00a0x"]
    for docs in (make_docs(texts), odd_docs):
        want = sorted((str(r.doc_id), *plain_measures(r.text)) for r in docs.collect())
        got = sorted((str(r[0]), *r[1:7]) for r in quality_rules.judge(docs).collect())
        assert got == want


def test_sites_that_mostly_fail_lose_their_other_documents(make_docs, prose):
    bad, good = ["short"] * 60 + [prose(80)], [prose(80) for _ in range(60)] + ["short"]
    few = ["short", prose(80)]
    docs = make_docs(bad + good + few + [prose(80)], sources=["bad"] * 61 + ["good"] * 61 + ["few"] * 2 + [None])
    kept = {r.doc_id: r.kept for r in quality_rules.judge(docs).collect()}
    assert not kept[60] and all(kept[i] for i in range(61, 121)) and not kept[121]
    assert kept[123] and kept[124]


def quality_sample(make_docs, prose, n=240):
    texts = [prose(80 + i) if i % 3 else (prose(4) + " ") * 30 if i % 2 else "#$ ".join(prose(80).split()) for i in range(n)]
    return make_docs(texts, sources=[f"s{i % 5}" for i in range(n)]), {i: int(i % 3 > 0) for i in range(n)}


def test_classifier_separates_held_out_documents(spark, make_docs, prose):
    docs, good = quality_sample(make_docs, prose)
    labels = spark.createDataFrame([(i, q) for i, q in good.items() if i < 160] + [(None, 1), (3, None)], "doc_id long, quality int")
    got = {r.doc_id: r.kept for r in quality_classifier.classify(docs, labels).collect()}
    held_out = [got[i] == bool(good[i]) for i in range(160, 240)]
    assert sum(held_out) >= 0.95 * len(held_out)
    kept = quality_classifier.keep_good(docs, labels)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {i for i, k in got.items() if k}


def test_a_site_record_moves_close_calls_and_small_sites_stay_near_the_rest(spark):
    rows = [("good", "a", 4.0)] * 300 + [("bad", "a", -4.0)] * 300 + [("new", "a", -4.0)] + [("bad", "b", -4.0)]
    shift = {(r._site, r._section): r["shift"] for r in quality_classifier.section_odds(
        spark.createDataFrame(rows, "site string, section string, evidence double")).collect()}
    assert shift["good", "a"] > 1 and shift["bad", "a"] < -1 and shift["bad", "b"] < -1
    assert abs(shift["new", "a"]) < abs(shift["bad", "a"])


def test_classifier_takes_odd_rows_and_missing_labels(spark, odd_docs):
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert quality_classifier.classify(odd_docs, none).filter("kept").count() == odd_docs.count()
    assert quality_classifier.keep_good(odd_docs.limit(0), none).count() == 0
