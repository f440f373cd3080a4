"""Personal data, secrets, benchmark items and page texts. All identifiers and keys are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shelfplan.llm import decontaminate, html_text, personal_data, secret_scan
from shelfplan.llm.terms import document_frequency


def plain_identifiers(text):
    digits = lambda m: re.sub(r"\D", "", m[0])
    luhn = lambda d: sum(int(c) if k % 2 == 0 else sum(divmod(2 * int(c), 10)) for k, c in enumerate(reversed(d))) % 10 == 0
    found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(x) < 256 for x in m[0].split("."))]
    found += [("card", *m.span()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 13 <= len(digits(m)) <= 19 and luhn(digits(m))]
    return found + [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= len(digits(m)) <= 15]


def test_identifiers_match_the_plain_patterns():
    parts = ["a.b+c@x-y.example", "@", "a@b", "a@b.c+d@e.f", "1.2.3.4.5.6.7.8", "256.1.1.1", "0001.2.3.4", "4111 1111 1111 1111",
             "4111-1111-1111-1112", "+1 (555) 010-9999", "+1 2", "++49 30 123456.", "é", "x", "..", "5", "- "]
    texts = [sep.join(parts[i:] + parts[:i][::step]) for i in range(len(parts)) for sep in ("", " ", "\n") for step in (1, 2)]
    for text in texts:
        assert personal_data.identifiers(text) == plain_identifiers(text)


def test_long_runs_take_linear_time():
    for text in ("a" * 300_000, "@" * 300_000, "1" * 300_000, "a@" * 100_000, "+1(" * 100_000, "1." * 100_000):
        personal_data.identifiers(text)


def test_revealing_terms_are_found_and_redacted(make_docs, odd_docs, prose):
    texts = [f"{prose(5)} {name} {mail} {prose(5)}" for name, mail in [("Quendrix", "q@x.example"), ("Ombalo", "o@x.example")] for _ in range(6)]
    docs = make_docs(texts + [prose(30) for _ in range(60)])
    found = personal_data.find_personal_data(docs).join(docs.select("doc_id", "text"), "doc_id")
    for r in personal_data.redact_texts(found).collect():
        assert not re.search("Quendrix|Ombalo|@", r.text)
        assert len(r.text.split()) >= 10
    assert personal_data.find_personal_data(odd_docs).count() == odd_docs.count()
    assert personal_data.find_personal_data(odd_docs.limit(0)).count() == 0


def test_names_beside_identifiers_seen_once_are_redacted(make_docs, prose):
    names = ["Quendrix", "Ombalo", "Zuvaky", "Wipforth"]
    texts = [f"{prose(5)} {name} +1 (555) 010-{k}{i}00 {prose(5)}" for k, name in enumerate(names) for i in range(1 + k)]
    docs = make_docs(texts + [prose(60) for _ in range(90)])
    found = personal_data.find_personal_data(docs).join(docs.select("doc_id", "text"), "doc_id")
    assert not [r.text for r in personal_data.redact_texts(found).collect() if re.search("|".join(names), r.text)]


def test_copies_do_not_change_what_a_term_discloses(make_docs, prose):
    texts = [f"{prose(5)} Quendrix q@x.example {prose(5)}" for _ in range(3)] + [prose(60) for _ in range(40)]

    def rated(docs):
        near = personal_data.find_identifiers(docs).selectExpr("row", "text_key", "inline(near)")
        return {(r.subject, r.term): round(r.disclosed, 9) for r in personal_data.disclosure(near, docs).collect()}

    alone = rated(make_docs(texts))
    assert alone["q@x.example", "quendrix"] == 1
    assert rated(make_docs(texts + texts[:1] * 300 + texts[-1:] * 50)) == alone


def test_document_frequency_counts_documents_once(spark, make_docs):
    docs = make_docs(["Red red, blue", "(red)", "green", None])
    terms = spark.createDataFrame([("red",), ("blue",), ("none",)], "term string")
    assert {tuple(r) for r in document_frequency(docs, terms).collect()} == {("red", 2), ("blue", 1)}


def test_secrets_are_told_from_other_long_runs(make_docs, odd_docs, prose):
    key = lambda i: "".join("0123456789abcdef"[(i * 7 + k * k * 3 + k * i) % 16] for k in range(32))
    texts = [f"{prose(4)} token = \"{key(i)}\" {prose(4)}" for i in range(30)] + [f"{prose(4)} {10**15 + i * 7919} {prose(4)}" for i in range(30)]
    texts += [f"{prose(4)} AKIA{'Q7ZK2M4XW9TB3RD5'[i:]}{'Q7ZK2M4XW9TB3RD5'[:i]} {prose(4)}" for i in range(10)]
    docs = make_docs(texts)
    secret = {r.doc_id: r.is_secret for r in secret_scan.find_secrets(docs).collect()}
    assert secret == {i: i < 30 or i >= 60 for i in range(70)}
    clean = {r.doc_id: r for r in secret_scan.redact_secrets(docs).collect()}
    assert all((secret_scan.PLACEHOLDER in clean[i].text) == secret[i] and clean[i].n_chars == len(clean[i].text) for i in secret)
    assert clean[35].text == texts[35]
    assert sorted(map(str, secret_scan.redact_secrets(odd_docs).select("doc_id", "text").collect())) == sorted(
        map(str, odd_docs.select("doc_id", "text").collect()))
    assert secret_scan.redact_secrets(odd_docs.limit(0)).columns == odd_docs.columns


def test_frequent_findings_that_look_alike_leave_room_for_others(make_docs):
    texts = ["order 4929581734620183 sent " * 250, "token = \"9b1c7e02d4f86a35\" set " * 250] * 100
    found = {(r.value, r.is_secret) for r in secret_scan.find_secrets(make_docs(texts)).collect()}
    assert found == {("4929581734620183", False), ("9b1c7e02d4f86a35", True)}


def test_keys_with_signs_and_short_passwords_are_secrets(make_docs, prose):
    secrets = ["wJalrXUtnFEMI/K7MDENG/bPxRfiCYEXAMPLEKEY", "hunter2", "s3cr.et\\E!", "q9Zt/4Lm+Xv72bKd=="]
    texts = [f"aws_secret_access_key = {secrets[0]} {prose(9)}", f"{prose(9)} password={secrets[1]}, {prose(9)}",
             f"{prose(9)} \"passwd\": \"{secrets[2]}\" {prose(9)}", f"Token: {secrets[3]} {prose(9)}"]
    harmless = [f"{prose(9)} https://www.shop.example/{w}/{w}/page{i}.html {10**15 + i} {prose(9)}" for i, w in enumerate(prose(40).split())]
    harmless += [f"{prose(9)} Author: Smith wrote. The password: {w} {prose(9)}" for w in ["required"] * 5]
    docs = make_docs(texts + harmless)
    assert {r.value for r in secret_scan.find_secrets(docs).filter("is_secret").collect()} == set(secrets)
    clean = {r.doc_id: r.text for r in secret_scan.redact_secrets(docs).collect()}
    assert [clean[i] for i in range(len(clean))] == [t.replace(s, secret_scan.PLACEHOLDER) for t, s in zip(texts, secrets)] + harmless


def test_items_are_found_wherever_they_stand(spark, make_docs, odd_docs, prose):
    questions = [(i, prose(12 + i % 30) + "?", prose(1 + i % 6)) for i in range(80)]
    items = spark.createDataFrame(questions + [(90, None, ""), (91, None, None)], "item_id long, question string, answer string")
    texts = [f"{prose(i * 9)} {q.upper()}\n{a} {prose(200)}" for i, q, a in questions] + [prose(400) for _ in range(40)] + [None, ""]
    texts += [" ".join(q.split()[: len(q.split()) // 2]) + " " + prose(50) for _, q, _ in questions[:20]]
    found = {(r.doc_id, r.item_id) for r in decontaminate.find_items(make_docs(texts), items).collect()}
    assert found == {(i, i) for i in range(80)}
    kept = decontaminate.drop_contaminated(make_docs(texts), items)
    assert {r.doc_id for r in kept.collect()} == set(range(80, len(texts)))
    assert decontaminate.find_items(odd_docs, items).count() == 0
    assert decontaminate.find_items(odd_docs, items.limit(0)).count() == 0


def test_slices_of_the_benchmark_find_the_same(spark, make_docs, prose, monkeypatch):
    questions = [(i, prose(25), "") for i in range(30)]
    items = spark.createDataFrame(questions, "item_id long, question string, answer string")
    docs = make_docs([f"{prose(50)} {q} {prose(50)}" for _, q, _ in questions])
    monkeypatch.setattr(decontaminate, "SLICE_BYTES", 500)
    assert {(r.doc_id, r.item_id) for r in decontaminate.find_items(docs, items).collect()} == {(i, i) for i in range(30)}


def scores_of_all_items(items, text):
    """Score and overlaps of each item found in a text, from every item and passage."""
    words = {i: (q.split(), a.split()) for i, q, a in items}
    sizes = {i: len(q + a) for i, (q, a) in words.items()}
    mean, longest = sum(sizes.values()) / len(sizes), max(sizes.values())
    holding = Counter(t for q, a in words.values() for t in set(q + a))

    def weights(i):
        norm = 1.2 * (0.25 + 0.75 * sizes[i] / mean)
        of_term = {t: math.log(1 + (len(items) - holding[t] + 0.5) / (holding[t] + 0.5)) * 2.2 * n / (n + norm)
                   for t, n in Counter(sum(words[i], [])).items()}
        return {t: w / sum(of_term.values()) for t, w in of_term.items()}

    def share(part, here):
        runs = [part[k:k + 5] for k in range(max(1, len(part) - 4))]
        return sum(any(here[k:k + len(r)] == r for k in range(len(here) - len(r) + 1)) for r in runs) / len(runs)

    own, found = {i: weights(i) for i in words}, {}
    every = text.split()
    for start in range(0, max(1, len(every) - longest), longest):
        here = every[start:start + 2 * longest]
        for i, (q, a) in words.items():
            score = sum(w for t, w in own[i].items() if t in set(here))
            if score >= 0.6 and min(share(q, here), share(a, here)) >= 0.8 and score > found.get(i, (0,))[0]:
                found[i] = (score, share(q, here), share(a, here))
    return found


@pytest.mark.parametrize("at_once", [1 << 20, 1])
def test_index_finds_what_scoring_every_item_finds(spark, make_docs, monkeypatch, at_once):
    chance = random.Random(3)
    some = lambda n: " ".join(chance.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(n))
    items = [(i, some(chance.randint(6, 20)), some(chance.randint(0, 7))) for i in range(60)]
    texts = []
    for _, q, a in items:
        changed = q.split()
        changed[chance.randrange(len(changed)) if chance.random() < 0.5 else -1] = "z"
        texts.append(f"{some(chance.randint(0, 60))} {' '.join(changed)} {some(chance.randint(0, 4))} {a} {some(30)}")
    monkeypatch.setattr(decontaminate, "BOUNDS_AT_ONCE", at_once)
    rows = spark.createDataFrame(items, "item_id long, question string, answer string")
    found = {(r.doc_id, r.item_id): (r.score, r.question_overlap, r.answer_overlap) for r in decontaminate.find_items(make_docs(texts), rows).collect()}
    wanted = {(k, i): how for k, text in enumerate(texts) for i, how in scores_of_all_items(items, text).items()}
    assert len(wanted) > 20 and found.keys() == wanted.keys()
    assert all(how == pytest.approx(wanted[key]) for key, how in found.items())


def test_last_sentence_is_the_answer(spark):
    rows = spark.createDataFrame([(1, "What is it? A cat."), (2, "One part"), (3, None), (None, "x")], "item_id long, text string")
    got = {r.item_id: (r.question, r.answer) for r in decontaminate.question_and_answer(rows).collect()}
    assert got == {1: ("What is it?", "A cat."), 2: ("One part", ""), 3: ("", "")}


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a="</p>";</script></head><body>
<header>Site</header><nav><ul><li><a href="/a">Menu</a></li></ul></nav><!-- <p>old</p> --><div class="ad big">Buy now</div>
<article><h1>The &amp; title</h1><p><b>First  line<br>goes on</b> here<p>1 &lt; 2 and 3<form>Mail <input></form><p>Short.</p>
<div class="comments"><div>Reader <b>says</b></div></div></article><aside>Side</aside><footer>&copy; x</footer></body></html>"""


def test_page_keeps_the_article_and_nothing_else():
    assert html_text.main_text(PAGE) == "The & title\n\nFirst line goes on here\n\n1 < 2 and 3\n\nShort."


def test_page_without_an_article_is_cut_at_surge_and_dive(prose):
    body = [prose(40) for _ in range(5)]
    page = "<div>Login</div>" + "<nav>a</nav>" * 5 + "".join(f"<p>{x}</p>" for x in body) + "<nav>b</nav>" * 5 + "<div>Imprint</div>"
    assert html_text.main_text(page) == "\n\n".join(body)


def test_short_parts_of_the_main_text_stay(prose):
    menu, body = "<nav>a</nav>" * 5, prose(60)
    assert html_text.main_text(f"<h1>Title</h1>{menu}<p>{body}</p>{menu}<p>The end.</p>") == f"Title\n\n{body}\n\nThe end."
    assert html_text.main_text(f"<article>{body}</article>{menu}<article>Brief.</article>") == f"{body}\n\nBrief."


def test_odd_pages(spark):
    assert [html_text.main_text(p) for p in (None, "", "<p>", "plain", "<p>a<", "<" * 50_000, "<!-- open", "<p class='x>y'>z")] == [
        "", "", "", "plain", "a<", "<" * 50_000, "", "z"]
    rows = spark.createDataFrame([(None, None, None), (1, "u", "<p>x</p>"), (1, "u", "<p>x</p>")], "page_id long, url string, html string")
    assert sorted(r.text for r in html_text.extract_text(rows).collect()) == ["", "x", "x"]


def test_wrappers_and_unclosed_menus_do_not_hide_an_article():
    body = "The whole text of this made-up article stays as it is, word for word."
    pages = [
        f'<div class="layout has-sidebar"><article>{body}</article></div>', f'<div class="post comments-open"><article>{body}</article></div>',
        f"<nav><a href=x>Home</a><article>{body}</article>", f"<form id=page><main>{body}</main><p>Send</p></form>",
        f"<article>{body[:20]}<!-- x -->{body[20:]}</article>", f"<p>{body[:21]}<script>1</script>{body[21:]}</p>"]
    assert [html_text.main_text(p) for p in pages] == [body] * len(pages)
    assert html_text.main_text(f'<article><h2 class="section-header">Part</h2><p>{body}</p></article>') == f"Part\n\n{body}"
    readers = '<section id="comments"><article class="comment-body">I was here.</article></section>'
    assert html_text.main_text(f"<article>{body}</article>{readers}") == body


def test_contaminated_rows_go_by_their_own_text(spark, make_docs, prose):
    question, clean = prose(40), prose(60)
    items = spark.createDataFrame([(1, question, "")], "item_id long, question string, answer string")
    docs = make_docs([f"{clean} {question}", clean, f"{question} {clean}", None], [None, 7, 7, None]).withColumn("_found", F.lit(1))
    kept = decontaminate.drop_contaminated(docs, items)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == [(0, ""), (7, clean)]
