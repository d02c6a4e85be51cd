"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_FLUSH = 1 << 20


def contract(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Edges ``(node, least node of its component)`` that say the same as ``a[i] - b[i]``."""
    nodes, places = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = places[: len(a)], places[len(a) :]
    root = np.arange(len(nodes))
    while len(a):
        high, low = np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
        np.minimum.at(root, high, low)
        while not np.array_equal(up := root[root], root):
            root = up
        apart = root[a] != root[b]
        a, b = a[apart], b[apart]
    moved = root != np.arange(len(nodes))
    return nodes[moved], nodes[root[moved]]


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    a = b = np.zeros(0, np.int64)
    pending, rows = [], 0

    def merged():
        parts = [(a, b), *pending]
        return contract(np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts]))

    for batch in batches:
        pending.append((batch.column(0).to_numpy(), batch.column(1).to_numpy()))
        rows += len(batch)
        if rows >= _FLUSH:
            a, b = merged()
            pending, rows = [], 0
    a, b = merged()
    yield pa.record_batch({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of the edges ``(a, b)``; the component is its least node.

    Each partition first reduces its edges to stars. Then large-star and small-star steps
    alternate until nothing moves; every step groups by node with partial minima, so a node
    with very many neighbours is no burden to one task before its join.
    """
    edges = edges.where("a <> b").selectExpr("cast(a as bigint) a", "cast(b as bigint) b")
    # Dealt by node, a node's edges are reduced once and not in every partition that made some.
    # The second time, the stars of different partitions meet.
    for _ in range(2):
        edges = edges.distinct().repartition("a").mapInArrow(_contract_partition, "a bigint, b bigint")
    edges = edges.distinct().checkpoint()

    def finished(rows: DataFrame) -> bool:
        """Whether every node has one edge, and that to a node without one."""
        several = rows.groupBy("a").agg((F.min("b") < F.max("b")).alias("several")).where("several")
        return several.isEmpty() and rows.join(rows.selectExpr("a as b"), "b", "left_semi").isEmpty()

    while not finished(edges):
        # a > b holds for every edge. Larger neighbours move to the least neighbour of each node.
        both = edges.unionByName(edges.selectExpr("b as a", "a as b"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).selectExpr("a", "least(a, m) as m")
        large = both.where("b > a").join(least, "a").selectExpr("b as a", "m as b").distinct()
        # Then each node and its smaller neighbours move to the least of them.
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").selectExpr("b as a", "m as b").where("a <> b").unionByName(least.selectExpr("a", "m as b"))
        edges = small.distinct().checkpoint()
    return edges.selectExpr("a as node", "b as component").unionByName(edges.selectExpr("b as node", "b as component").distinct())
