from __future__ import annotations

import random
import re
from fractions import Fraction

import numpy as np

from marketlake.llm import ngram_join
from marketlake.llm.graph import connected_components
from tests.llm.rows import documents, odd_texts, words


def _sets(text: str | None, n: int) -> set:
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[i : i + n]) for i in range(max(1, len(found) - n + 1))} if found else set()


def brute_components(texts: list, n: int, percent: int) -> list[int]:
    """Compare every pair; the least id of each group."""
    sets = [_sets(t, n) for t in texts]
    root = list(range(len(texts)))
    for y in range(len(texts)):
        for x in range(y):
            if sets[x] and sets[y] and 100 * len(sets[x] & sets[y]) >= percent * len(sets[x] | sets[y]):
                low, high = sorted((root[x], root[y]))
                root = [low if r == high else r for r in root]
    return root


def _edited(rng: random.Random, base: list[str], edits: int) -> str:
    own = list(base)
    for _ in range(edits):
        own[rng.randrange(len(own))] = rng.choice(words(rng, 3))
    return " ".join(own)


def test_groups_equal_comparing_every_pair(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK_DOCS", 16)
    monkeypatch.setattr(ngram_join, "COMMON_LEAST", 20)
    rng = random.Random(3)
    passage = " ".join(words(rng, 30))
    texts = odd_texts() * 2
    for length in (1, 4, 9, 30, 200, 500):
        base = words(rng, length)
        texts += [_edited(rng, base, k % (1 + length // 40)) for k in range(30)]
    texts += [" ".join(words(rng, 90)) + " " + passage for _ in range(40)]
    rng.shuffle(texts)
    got = {r["doc_id"]: r for r in ngram_join.link_documents(documents(spark, texts, extra="component"), 4, 0.85).collect()}
    assert len(got) == len(texts)
    assert [got[k]["n_shingles"] for k in range(len(texts))] == [len(_sets(t, 4)) for t in texts]
    assert [got[k]["component_id"] for k in range(len(texts))] == brute_components(texts, 4, 85)


def test_texts_that_only_share_a_passage_are_not_compared(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK_DOCS", 16)
    compared, links = spark.sparkContext.accumulator(0), ngram_join._links

    def counted(threshold):
        inner = links(threshold)

        def run(table):
            compared.add(len(table))
            return inner(table)

        return run

    monkeypatch.setattr(ngram_join, "_links", counted)
    rng = random.Random(5)
    passage = " ".join(words(rng, 60))
    texts = [" ".join(words(rng, 40)) + " " + passage for _ in range(80)]
    texts += [text + " end" for text in texts[:10]]
    got = {r["doc_id"]: r["component_id"] for r in ngram_join.link_documents(documents(spark, texts), 4, 0.85).collect()}
    assert got == {k: k % 80 for k in range(90)}
    assert compared.value <= 40


def test_sketches_differ_in_no_more_bits_than_sets_in_shingles():
    rng = np.random.default_rng(6)
    for size in (1, 30, 200, 3000):
        left = np.unique(rng.integers(0, 1 << 63, size, dtype=np.uint64))
        right = np.concatenate([left[size // 10 :], rng.integers(0, 1 << 63, size // 10, dtype=np.uint64)])
        a, b = (np.frombuffer(ngram_join.sketch(s), np.uint8) for s in (left, right))
        assert np.bitwise_count(a ^ b).sum() <= len(np.setxor1d(left, right))


def test_linked_sets_share_a_key():
    rng = np.random.default_rng(4)
    for threshold in (Fraction(17, 20), Fraction(4, 5)):
        for size in (*range(1, 60), 100, 333, 1000):
            whole = np.unique(rng.integers(0, 1 << 63, size, dtype=np.uint64) * np.uint64(2))
            lost = int(size * (1 - threshold))
            part = np.sort(rng.permutation(whole)[: size - lost])
            common = np.sort(rng.permutation(whole)[: size // 2])
            keys = [set(ngram_join.blocking_keys(s, common, threshold).tolist()) for s in (whole, part)]
            assert keys[0] & keys[1]


def test_long_words_of_a_regular_pattern_differ(spark):
    # Two words without a common part whose plain polynomial hashes agree; made up for the test.
    turns = [bin(k).count("1") % 2 for k in range(2048)]
    texts = ["".join("ab"[x] for x in turns), "".join("ba"[x] for x in turns)]
    got = ngram_join.link_documents(documents(spark, [*texts, texts[0].upper()]), 4, 0.85).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == {0: 0, 1: 1, 2: 0}


def test_empty_table_has_no_groups(spark):
    assert ngram_join.link_documents(documents(spark, ["x"]).where("false")).count() == 0


def test_components_of_a_chain_a_star_and_repeated_edges(spark):
    edges = [(k, k + 1) for k in range(100)] + [(500, k) for k in range(501, 700)] + [(900, 900), (7, 6), (7, 6)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert got == {k: 0 for k in range(101)} | {k: 500 for k in range(500, 700)}
