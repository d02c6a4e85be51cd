from __future__ import annotations

import random
import re

import numpy as np

from marketlake.llm import decontaminate, sharding, topk, url_rules
from tests.llm.rows import documents, odd_texts, words


def _nearest(rows, queries, k):
    out = []
    for q, vector in queries:
        scores = [(-int(np.dot(vector, v)), i) for i, v in rows if i != q]
        out += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k])]
    return sorted(out)


def test_top_k_equals_scanning_every_pair(spark):
    rng = np.random.default_rng(1)
    rows = [(i, rng.integers(-200, 200, 10).tolist()) for i in range(300)]
    rows += [(i, rows[7][1]) for i in range(300, 400)]  # ties
    odd = [(900, None), (901, [1] * 9 + [None]), (None, [1] * 10)]
    vectors = spark.createDataFrame([(i, v, 1) for i, v in rows + odd], "vec_id long, vector array<long>, score int")
    got = topk.top_k(vectors, vectors.where("vec_id % 50 = 0"), k=5)
    assert sorted(map(tuple, got.collect())) == _nearest(rows, [r for r in rows if r[0] % 50 == 0], 5)


def test_many_queries_are_broadcast_in_groups(spark, monkeypatch):
    monkeypatch.setattr(topk, "QUERY_BLOCK", 8)
    monkeypatch.setattr(topk, "BLOCKS_AT_ONCE", 2)
    rng = np.random.default_rng(3)
    rows = [(i, rng.integers(-200, 200, 6).tolist()) for i in range(40)]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = topk.top_k(vectors, vectors, k=3)
        plan = got._jdf.queryExecution().executedPlan().toString()
        assert sorted(map(tuple, got.collect())) == _nearest(rows, rows, 3)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "BroadcastNestedLoopJoin" in plan and "SortMergeJoin" not in plan


def test_top_k_with_fewer_vectors_than_asked(spark):
    vectors = spark.createDataFrame([(1, [1, -5]), (2, [-3, 2]), (3, [0, 0])], "vec_id long, vector array<long>")
    assert sorted(map(tuple, topk.top_k(vectors, vectors.where("vec_id = 1")).collect())) == [(1, 1, 3, 0), (1, 2, 2, -13)]
    assert topk.top_k(vectors.where("false"), vectors.where("false")).count() == 0


def test_components_are_floored_and_unusable_vectors_left_out(spark):
    rows = spark.createDataFrame([([0.5, -0.001],), ([float("nan"), 1.0],), ([float("inf"), 1.0],), ([None, 1.0],), (None,)], "v array<float>")
    assert [r[0] for r in rows.select(topk.quantized(rows.v)).collect()] == [[128, -1], None, None, None, None]


def _shingles(text):
    found = re.findall(r"(?:[^\W_]|[^\x00-\x7f])+", (text or "").lower())
    return {tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


def test_leaks_equal_comparing_every_pair(spark):
    rng = random.Random(2)
    items = [" ".join(words(rng, n)) for n in (3, 5, 6, 15, 40, 57)] + ["", None]
    texts = odd_texts()
    for item in items[:6]:
        own = item.split()
        for lost in range(0, len(own) // 3):
            texts.append(" ".join(words(rng, 300) + own[lost:] + words(rng, 300)).replace("th", "TH").replace(" ", ", "))
    texts += [items[0], items[4].replace(" ", "\n") + "!"]
    table = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]) for r in decontaminate.find_leaks(documents(spark, texts, extra="item_id"), table).collect()}
    want = {
        (d, i) for d, text in enumerate(texts) for i, item in enumerate(items)
        if (s := _shingles(item)) and len(s & _shingles(text)) >= 0.8 * len(s)
    }
    assert got == want and len(want) > 20


def test_no_items_no_leaks(spark):
    table = spark.createDataFrame([], "item_id long, text string")
    assert decontaminate.find_leaks(documents(spark, odd_texts()), table).count() == 0


RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block")]


def test_the_longest_rule_judges_a_url(spark):
    expected = {
        "https://WWW.Example.com/en/1?x=/de/": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "http://m.example.com/en/": ("m.example.com", "/en/", "example.com/en/", "block"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com": ("example.com", "", None, "allow"),
        "http://a.net/es/x#/fr/": ("a.net", "/es/x", "net/es/", "block"),
        "http://a.network/es/x": ("a.network", "/es/x", None, "allow"),
        "net/es/": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
    }
    urls = [*expected, *expected] + ["http://busy.example.com/en/a"] * 500
    pages = spark.createDataFrame([(k, u, "x") for k, u in enumerate(urls)], "page_id long, url string, host string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    got = {r["page_id"]: tuple(r)[1:] for r in url_rules.judge_urls(pages, rules).collect()}
    assert len(got) == len(urls)
    for k, url in enumerate(urls):
        assert got[k] == expected.get(url, ("busy.example.com", "/en/a", "example.com/en/", "block"))
    assert url_rules.judge_urls(pages.where("false"), rules).count() == 0


def test_shards_are_full_and_one_more_takes_rows_only_into_itself(spark):
    rows = spark.range(4000).selectExpr("nullif(id % 3900, 5) as doc_id", "'x' as shard", "id as slot2")
    placed = sharding.assign_shards(rows, "doc_id", [1.0] * 7 + [3.0], order=["slot2"]).withColumn("grown", sharding.rendezvous_shard(rows.doc_id, [1.0] * 7 + [3.0, 1.0]))
    got = placed.collect()
    assert len(got) == 4000 and all(r["grown"] in (r["shard"], 8) for r in got)
    slots = {s: sorted(r["slot"] for r in got if r["shard"] == s) for s in range(8)}
    assert all(own == list(range(len(own))) for own in slots.values())
    assert 1000 < len(slots[7]) < 1400 and 300 < len(slots[0]) < 500
    assert len({(r["doc_id"], r["shard"]) for r in got}) == 3900
