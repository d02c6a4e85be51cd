"""Exact top-k search by inner product with a three-phase uniform threshold.

The dimensions are cut into bands; each band is a list of partial scores.

1. Every block of vectors gives, for each query and band, the vectors with the highest
   partial scores. Their whole scores are gathered; the k-th highest is a safe cutoff: at
   least k vectors reach it.
2. The cutoff goes back to the blocks with the queries. A vector that reaches it has at
   least ``cutoff / bands`` in one band, so all entries below that in every band are left.
3. The remaining vectors' whole scores are computed exactly and the best k are kept.

Queries and vectors meet as packed blocks of bounded size: the blocks of queries are
broadcast, a bounded group at a time, and pass all blocks of vectors where these lie, so
vectors are never shuffled. No row is made for a pair that no phase keeps. Scores are exact
integers. Vectors that are null or hold null or non-finite components take no part. Rows
with a null id take no part either. A repeated id is judged row by row as a candidate,
and as one query with its least vector. Other columns are not read.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.staging import staged

BLOCK = 4096
QUERY_BLOCK = 1024
BLOCKS_AT_ONCE = 16
"""Query blocks in one broadcast."""
BANDS = 4
_FOUND = "query_id bigint, vec_id bigint, score bigint"


def quantized(vector: Column, scale: int = 256) -> Column:
    """``floor(scale * x)`` of each component as long; null if a component is null or not finite."""
    good = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(good, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _matrix(values: bytes, rows: int) -> np.ndarray:
    return np.frombuffer(values, np.int64).reshape(rows, -1)


def _pack(batches, size=BLOCK):
    """Blocks of up to ``size`` vectors: ids and components as bytes."""
    for batch in batches:
        for at in range(0, len(batch), size):
            own = batch.slice(at, size)
            vectors = own.column(1)
            width = len(vectors[0])
            if any(len(v) != width for v in vectors):
                raise ValueError("vectors must have one length")
            yield pa.record_batch({
                "ids": pa.array([own.column(0).to_numpy().tobytes()]), "width": pa.array([width], pa.int32()),
                "vectors": pa.array([vectors.flatten().to_numpy().astype(np.int64).tobytes()]),
            })


def _best(query: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of each query's k best entries, ties to the smaller id."""
    order = np.lexsort((ids, -scores, query))
    first = np.searchsorted(query[order], query[order])
    return order[np.arange(len(order)) - first < k]


def _scan(k: int, exclude_self: bool, with_cutoff: bool):
    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids, queries = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["query_ids"], np.int64)
                v, q = _matrix(row["vectors"], len(ids)), _matrix(row["queries"], len(queries))
                if v.shape[1] != q.shape[1]:
                    raise ValueError("vectors must have one length")
                largest = float(np.abs(v).max(initial=0)) * float(np.abs(q).max(initial=0)) * max(v.shape[1], 1)
                kind = np.float32 if largest < 2**24 else np.float64 if largest < 2**53 else np.int64
                cuts = np.array_split(np.arange(v.shape[1]), BANDS)
                bands = [q[:, c].astype(kind) @ v[:, c].astype(kind).T for c in cuts if len(c)]
                own = (queries[:, None] == ids[None, :]) if exclude_self else np.zeros((len(queries), len(ids)), bool)
                keep = np.zeros_like(own)
                if with_cutoff:
                    cutoff = np.frombuffer(row["cutoffs"], np.int64)
                    for band in bands:
                        keep |= band >= (cutoff / len(bands))[:, None] - 1e-6 * np.abs(cutoff)[:, None]
                else:
                    for band in bands:
                        top = min(k + int(exclude_self), band.shape[1])
                        np.put_along_axis(keep, np.argpartition(-band, top - 1, axis=1)[:, :top], True, axis=1)
                at, who = np.nonzero(keep & ~own)
                scores = np.sum([band[at, who] for band in bands], axis=0).astype(np.int64) if bands else np.zeros(len(at), np.int64)
                if with_cutoff:
                    enough = scores >= cutoff[at]
                    at, who, scores = at[enough], who[enough], scores[enough]
                best = _best(at, ids[who], scores, k)
                yield pa.record_batch({"query_id": pa.array(queries[at[best]]), "vec_id": pa.array(ids[who[best]]), "score": pa.array(scores[best])})

    return run


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, exclude_self: bool = True) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's k highest scores over all vectors.

    Both tables have ``vec_id`` and ``vector`` (array of long). With ``exclude_self`` the
    vectors that carry a query's own id are no candidates for it.
    """
    usable = "vec_id is not null and forall(vector, x -> x is not null)"
    blocks = vectors.where(usable).select(F.col("vec_id").cast("bigint"), "vector")
    blocks = blocks.mapInArrow(_pack, "ids binary, width int, vectors binary")
    asked = queries.where(usable).groupBy(F.col("vec_id").cast("bigint").alias("query_id")).agg(F.min("vector").alias("vector"))
    groups = max(1, -(-asked.count() // QUERY_BLOCK))

    def meet(asked: DataFrame, columns: list[str]) -> DataFrame:
        def pack(table: pa.Table) -> pa.Table:
            row = {"query_ids": pa.array([table["query_id"].to_numpy().tobytes()]),
                   "queries": pa.array([table["vector"].combine_chunks().flatten().to_numpy().tobytes()])}
            return pa.table(row | {f"{c}s": pa.array([table[c].to_numpy().tobytes()]) for c in columns})

        shape = "query_ids binary, queries binary" + "".join(f", {c}s binary" for c in columns)
        if groups > BLOCKS_AT_ONCE:
            asked = staged(asked, "top-k-queries")
        dealt = asked.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(groups)).cast("int"))
        parts = []
        for first in range(0, groups, BLOCKS_AT_ONCE):
            own = dealt.where(F.col("block").between(first, first + BLOCKS_AT_ONCE - 1))
            parts.append(blocks.crossJoin(F.broadcast(own.groupBy("block").applyInArrow(pack, shape))))
        return reduce(DataFrame.unionAll, parts)

    def trimmed(found: DataFrame) -> DataFrame:
        place = F.expr("row_number() over (partition by query_id order by score desc, vec_id)")
        return found.withColumn("rank", place).where(F.col("rank") <= k)

    gathered = trimmed(meet(asked, []).mapInArrow(_scan(k, exclude_self, False), _FOUND))
    cutoffs = gathered.groupBy("query_id").agg(F.min("score").alias("cutoff"), F.count("*").alias("n"))
    # With fewer than k candidates in all, every score is enough.
    lowest = -(1 << 62)
    asked = asked.join(cutoffs, "query_id", "left").select("query_id", "vector", F.when(F.col("n") >= k, F.col("cutoff")).otherwise(F.lit(lowest)).alias("cutoff"))
    found = trimmed(meet(asked, ["cutoff"]).mapInArrow(_scan(k, exclude_self, True), _FOUND))
    return found.select("query_id", "rank", "vec_id", "score")
