from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from marketlake.llm import manifest
from tests.llm.rows import odd_texts


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def brute_tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root, and the siblings of each leaf from its level up."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, k in enumerate(at):
            run = range(k - k % 2, min(k - k % 2 + 2, len(nodes)))
            paths[leaf] += [nodes[x] for x in run if x != k]
            at[leaf] = k // 2
        nodes = [digest(*nodes[k : k + 2]) for k in range(0, len(nodes), 2)]
    return nodes[0], paths


@pytest.mark.parametrize("levels", [2, 8])
def test_manifest_equals_hashing_pair_by_pair(spark, monkeypatch, levels):
    strings = {name: getattr(manifest, name).replace("sequence(1, 8)", f"sequence(1, {levels})").replace("sequence(0, 7)", f"sequence(0, {levels - 1})") for name in ("_LEVEL_STRINGS", "_SIBLINGS")}
    for name, value in {"LEVELS": levels, "BLOCK": 1 << levels, **strings}.items():
        monkeypatch.setattr(manifest, name, value)
    sizes = {None: 1, "": 2, "de": 3, "en": 77, "é": 16, "zz": 33}
    rows = [(k, lang, text) for lang, n in sizes.items() for k, text in enumerate((odd_texts() * 7)[:n])]
    docs = spark.createDataFrame([(r[0], *r[1:], "x") for r in reversed(rows)], "doc_id long, lang string, text string, leaf string")
    found = manifest.merkle_manifest(docs, "lang", "doc_id", manifest.leaf_digest(F.col("doc_id"), F.col("text")), keep={"lang": F.col("lang")})
    got = {(r["lang"], r["doc_id"]): r for r in found.select("*", manifest.folded(F.col("leaf"), F.col("path")).alias("again"), manifest.siblings(F.col("path")).alias("beside")).collect()}
    assert len(got) == len(rows)
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaves = {lang: [digest(field(k), field(t)) for k, own, t in rows if own == lang] for lang in sizes}
    trees = {lang: brute_tree(own) for lang, own in leaves.items()}
    names = sorted(sizes, key=lambda x: (x is not None, (x or "").encode()))
    root, tops = brute_tree([trees[x][0] for x in names])
    for lang, k in got:
        r, (subroot, paths) = got[lang, k], trees[lang]
        assert (r["leaf"], r["subroot"], r["root"], r["again"]) == (leaves[lang][k], subroot, root, root)
        assert r["beside"] == "".join(paths[k] + tops[names.index(lang)])


def test_a_changed_row_no_longer_gives_the_root(spark):
    docs = spark.range(50).selectExpr("id as doc_id", "'en' as lang")
    found = manifest.merkle_manifest(docs, "lang", "doc_id", manifest.leaf_digest(F.col("doc_id")))
    other = manifest.folded(manifest.leaf_digest(F.col("doc_id") + 1), F.col("path"))
    assert found.where(other == F.col("root")).isEmpty()


def test_an_empty_table_has_no_root(spark):
    docs = spark.createDataFrame([], "doc_id long, lang string")
    assert manifest.merkle_manifest(docs, "lang", "doc_id", manifest.leaf_digest(F.col("doc_id"))).count() == 0
