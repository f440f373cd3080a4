"""URL rules, trust along links, and the laws of shuffled shards."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from shelfplan.llm import sharding, url_filter


def test_longest_rule_decides_and_odd_urls_have_no_host(spark):
    urls = {"http://A.Example.ORG/es/x": "example.org/es/", "http://example.org/en/12?q": "example.org/en/1", "x://b.org/": "org/",
            "http://notexample.com/fr/": "com/fr/", "http://x.net/com/fr/": None, "no scheme": None, None: None, "http://org": None, "": None}
    pages = spark.createDataFrame([(i, u, None, "h") for i, u in enumerate(urls)], "page_id long, url string, html string, host string")
    got = {r.page_id: r for r in url_filter.judge_pages(pages).collect()}
    assert {i: got[i].rule for i in got} == dict(enumerate(urls.values()))
    assert got[0].host == "a.example.org" and got[0].path == "/es/x" and got[0].verdict == "block"
    assert (got[5].host, got[5].path, got[5].verdict) == ("", "", "allow")
    assert url_filter.judge_pages(pages.limit(0)).count() == 0


def test_trust_follows_links_and_distrust_goes_against_them(spark):
    link = lambda *hosts: "".join(f'<a href="https://{h}/p">x</a>' for h in hosts)
    rows = [("http://good.org/", link("friend.net")), ("http://friend.net/", link("second.net")), ("http://second.net/", ""),
            ("http://bad.com/de/", ""), ("http://farm.net/", link("bad.com")), ("http://alone.net/", None)]
    pages = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "page_id long, url string, html string")
    got = {r.host: r.verdict for r in url_filter.judge_pages(pages).collect()}
    assert got == {"good.org": "allow", "friend.net": "allow", "second.net": "allow", "bad.com": "block", "farm.net": "block", "alone.net": "allow"}


def test_shards_hold_every_row_once_in_random_order(make_docs, odd_docs):
    docs = make_docs([f"text {i} " * (i % 50) for i in range(1003)])
    buckets = sharding.shuffled_buckets(docs, bucket_bytes=20_000)
    rows = sharding.deal_out(buckets, 8).select("doc.*", "shard", "slot").collect()
    assert sorted(r.doc_id for r in rows) == list(range(1003))
    sizes = Counter(r.shard for r in rows)
    assert len(sizes) == 8 and max(sizes.values()) - min(sizes.values()) == 1
    assert all(sorted(r.slot for r in rows if r.shard == s) == list(range(n)) for s, n in sizes.items())
    order = [r.doc_id for r in sorted(rows, key=lambda r: (r.slot, r.shard))]
    rising = sum(a < b for a, b in zip(order, order[1:]))
    assert 400 < rising < 600 and buckets.select("bucket").distinct().count() > 5
    assert buckets.select("doc.*").columns == docs.columns
    assert sharding.deal_out(sharding.shuffled_buckets(odd_docs)).count() == odd_docs.count()
    assert sharding.deal_out(sharding.shuffled_buckets(docs.limit(0))).count() == 0


def test_same_seed_gives_the_same_order(spark, make_docs, tmp_path):
    make_docs([f"t{i}" for i in range(200)]).write.parquet(f"{tmp_path}/docs")
    order = lambda seed: [r.doc_id for r in sharding.deal_out(sharding.shuffled_buckets(spark.read.parquet(f"{tmp_path}/docs"), bucket_bytes=2_000, seed=seed))
                          .select(F.col("doc.doc_id"), "shard", "slot").orderBy("slot", "shard").collect()]
    assert order(1) == order(1) != order(2)


def test_strangers_below_one_country_suffix_share_no_verdict(spark):
    urls = ["http://www.bad.co.uk/x", "http://shop.bad.co.uk/", "http://innocent.co.uk/", "http://co.uk/"]
    pages = spark.createDataFrame([(i, u, "") for i, u in enumerate(urls)], "page_id long, url string, html string")
    got = {r.host: r.verdict for r in url_filter.judge_pages(pages, {"www.bad.co.uk/": "block"}).collect()}
    assert got == {"www.bad.co.uk": "block", "shop.bad.co.uk": "block", "innocent.co.uk": "allow", "co.uk": "allow"}


def test_ranks_equal_a_walk_over_a_matrix(spark):
    import numpy as np
    chance = np.random.default_rng(3)
    n, kinds = 12, ["allow", "block"]
    links = [(k, f"h{a}", f"h{b}", int(chance.integers(1, 5))) for k in kinds for a in range(n) for b in range(n)
             if a != b and chance.random() < 0.25]
    seeds = [(k, f"h{i}", int(chance.integers(1, 4))) for k in kinds for i in range(3)]
    found = url_filter.spread(spark.createDataFrame(links, "kind string, source string, target string, weight long"),
                              spark.createDataFrame(seeds, "kind string, host string, mass long"))
    got = {(r.kind, r.host): r["rank"] for r in found.collect()}
    for kind in kinds:
        flow, start = np.zeros((n, n)), np.zeros(n)
        for k, a, b, w in links:
            flow[int(b[1:]), int(a[1:])] += w * (k == kind)
        for k, h, m in seeds:
            start[int(h[1:])] += m * (k == kind)
        flow /= np.maximum(flow.sum(0), 1)
        ranks = np.linalg.solve(np.eye(n) - url_filter.DAMPING * flow, (1 - url_filter.DAMPING) * start)
        assert all(abs(got.get((kind, f"h{i}"), 0) - ranks[i]) < 0.02 * start.sum() for i in range(n))
