"""Personal data in texts: direct identifiers, and the terms that give them away.

Email addresses, IP addresses, card and phone numbers are found by their form. What stands
beside them can reveal them as well, a name beside a phone number for instance. How much a
term reveals is measured on the whole corpus: of the information needed to single out an
identifier, -log p(identifier), a term gives log p(identifier | term) / p(identifier). Most
identifiers occur only once, so the same is measured for each kind of identifier as a whole: a
term that is seldom seen except beside phone numbers gives away the one that it stands beside. Terms
that give more than ``GENERALISE_FROM`` of it are replaced by what kind of word they are, and
from ``REMOVE_FROM`` on they are removed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfplan.llm.terms import MARKS, document_frequency
from shelfplan.llm.workspace import stage, table
from shelfplan.session import ship_package

KINDS = ["email", "ip", "card", "phone"]
NEAR_WORDS = 4
MIN_TEXTS = 3
GENERALISE_FROM = 0.6
REMOVE_FROM = 0.9

EMAIL_NAME = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
WORD = re.compile(rf"[^\s{re.escape(MARKS)}]+")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    start = 0
    while (at := text.find("@", start)) >= 0:
        name = at - start - len(text[start:at].rstrip(EMAIL_NAME))
        domain = DOMAIN.match(text, at + 1) if name else None
        start = at + 1
        if domain:
            yield at - name, domain.end()
            start = domain.end()


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def identifiers(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of each identifier, by kind as in ``KINDS``, then by start."""
    found = [("email", *span) for span in _emails(text)] if "@" in text else []
    found += [("ip", *m.span()) for m in IP.finditer(text)
              if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split("."))]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 13 and 13 <= len(digits := re.sub("[ -]", "", m[0])) <= 19 and _luhn(digits):
            found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= sum(c.isdecimal() for c in m[0]) <= 15]
    return found


def _neighbours(text: str, spans: list[tuple[str, int, int]]) -> Iterator[dict]:
    """The nearest words on both sides of each identifier, outside all identifiers."""
    for kind, start, end in spans:
        before = [(m.start() + max(0, start - 200), m.end() + max(0, start - 200)) for m in WORD.finditer(text[max(0, start - 200):start])]
        after = [(m.start() + end, m.end() + end) for m in WORD.finditer(text[end:end + 200])]
        for a, b in before[-NEAR_WORDS:] + after[:NEAR_WORDS]:
            if not any(a < e and s < b for _, s, e in spans):
                yield {"kind": kind, "identifier": text[start:end], "term": text[a:b].lower(), "start": a, "end": b}


FOUND = ("spans array<struct<kind string, start int, end int>>, "
         "near array<struct<kind string, identifier string, term string, start int, end int>>")


def find_identifiers(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows (row, doc_id, text_key, spans, near), one per input row; ``near`` holds the words beside the identifiers."""
    ship_package(docs.sparkSession)
    schema = pa.struct([("spans", pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))),
                        ("near", pa.list_(pa.struct([("kind", pa.string()), ("identifier", pa.string()), ("term", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                text = text.as_py() or ""
                spans = identifiers(text)
                rows.append({"spans": [dict(zip(("kind", "start", "end"), s)) for s in spans], "near": list(_neighbours(text, spans))})
            found = pa.array(rows, schema)
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("doc_id"), batch.column("text_key"), *found.flatten()],
                                             ["row", "doc_id", "text_key", "spans", "near"])

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"),
                       F.xxhash64(text_col).alias("text_key"), F.col(text_col).alias("text"))
    return rows.mapInArrow(find, f"row long, doc_id {dict(docs.dtypes)[id_col]}, text_key long, {FOUND}")


def disclosure(near: DataFrame, docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Rows (subject, term, disclosed): the share of a subject's information that a term gives.

    Subjects are the identifiers and the kinds of identifiers. A single identifier is only rated with
    terms that stand beside it in ``MIN_TEXTS`` different texts: equal texts are one piece of
    evidence, and what stands together once may do so by chance. Kinds are rated with every term.
    All counts are of different texts.
    """
    texts = F.count_distinct("text_key")
    together = lambda subject: near.groupBy(F.col(subject).alias("subject"), "term").agg(texts.alias("together"))
    alone = lambda subject: near.groupBy(F.col(subject).alias("subject")).agg(texts.alias("n_subject"))
    pairs = together("identifier").filter(F.col("together") >= MIN_TEXTS).join(alone("identifier"), "subject")
    pairs = stage(pairs.unionByName(together("kind").join(F.broadcast(alone("kind")), "subject")), "near-pairs")
    of_term = document_frequency(docs, pairs.select("term").distinct(), text_col, equal_texts_once=True)
    total = docs.select(F.xxhash64(text_col)).distinct().count()
    given = F.log(F.col("together") * F.lit(float(total)) / (F.col("n_subject") * F.greatest("n_docs", "together")))
    return (pairs.join(of_term, "term")
            .withColumn("disclosed", given / F.greatest(F.log(F.lit(float(total)) / F.col("n_subject")), F.lit(1e-9)))
            .select("subject", "term", "disclosed"))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows (doc_id, spans, terms), one per input row.

    ``spans`` are the identifiers by kind and start, ``terms`` the revealing terms beside them as
    (start, end, disclosed) by start. Offsets count characters, ends are exclusive. A null text
    counts as empty. Ids may be null or repeat.
    """
    found = stage(find_identifiers(docs, id_col, text_col), "identifiers")
    near = found.select("row", "text_key", F.inline("near"))
    revealing = disclosure(near, docs, text_col).filter(F.col("disclosed") >= GENERALISE_FROM)
    subjects = near.select("row", "term", "start", "end", F.explode(F.array("kind", "identifier")).alias("subject"))
    terms = (subjects.join(revealing, ["subject", "term"]).groupBy("row", "start", "end").agg(F.max("disclosed").alias("disclosed"))
             .groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "end", "disclosed"))).alias("terms")))
    return found.join(terms, "row", "left").select("doc_id", "spans", "terms")


def redact(text: str, spans: list, terms: list) -> str:
    """``text`` with identifiers and terms replaced: by their kind in brackets, or by nothing."""
    cuts = [(s["start"], s["end"], f"[{s['kind']}]") for s in spans]
    for t in terms:
        word = text[t["start"]:t["end"]]
        kind = "[number]" if word[:1].isdigit() else "[name]" if word[:1].isupper() else "[word]"
        cuts.append((t["start"], t["end"], "" if t["disclosed"] >= REMOVE_FROM else kind))
    parts, at = [], 0
    for start, end, instead in sorted(cuts, key=lambda c: (c[0], -c[1])):
        if start >= at:
            parts += [text[at:start], instead]
        at = max(at, end)
    return "".join(parts) + text[at:]


def redact_texts(found: DataFrame, text_col: str = "text") -> DataFrame:
    """``found`` (text, spans, terms) with its texts redacted; a null text stays null."""
    ship_package(found.sparkSession)

    @F.pandas_udf("string")
    def redacted(texts: pd.Series, spans: pd.Series, terms: pd.Series) -> pd.Series:
        rows = zip(texts, spans, terms)
        return pd.Series([None if t is None else redact(t, [] if s is None else s, [] if x is None else x) for t, s, x in rows], dtype=object)

    return found.withColumn(text_col, redacted(text_col, "spans", "terms"))


def _listed(spans: Column, kind=lambda s: s["kind"]) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kind(s), s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = find_personal_data(table(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    base = _listed(F.col("spans"))
    terms = _listed(F.col("terms"), lambda s: F.lit("term"))
    return found.select("doc_id", *[count(k).alias(f"n_{k}") for k in KINDS], F.sha2(base, 256).alias("base_sha256"),
                        F.concat_ws(",", F.nullif(base, F.lit("")), terms).alias("spans"))
