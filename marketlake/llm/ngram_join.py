"""Near-duplicate documents by the Jaccard similarity of their word n-gram sets.

The overlaps of all documents are the product of the sparse document-by-n-gram matrix
with its transpose. It is computed only in blocks that can hold a link:

1. Every set is profiled: its size and a fingerprint. Equal sets are linked at once and
   one of them stands for all.
2. Two linked sets differ in few n-grams, at most k for their size class. The n-gram
   hashes are cut into more than k ranges, so linked sets agree in whole ranges. Each
   range's content is a key, and documents that share a key come into one bucket. This
   loses no link. Ranges that hold only n-grams of very many documents are left out as
   long as enough other ranges must agree.
3. Texts that share passages chain up to large buckets. Those are split by sketches: bit k
   tells whether the set holds an odd number of n-grams with remainder k. Two sketches differ
   in no more bits than their sets in n-grams, so linked sets stay together, while a sketch
   takes a small part of the room of its text.
4. Within a bucket, blocks of documents are multiplied block by block, n-gram columns a
   slice at a time, adding up overlap counts. Blocks whose set sizes are too far apart are
   skipped. Only a spanning forest of the links leaves a block.

A text without words has an empty set and is linked with nothing. A shorter text than an
n-gram is one n-gram. Rows that share an id are one record, linked by it; a null id is
linked with nothing. Hashes have 64 bits.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.graph import connected_components, contract
from marketlake.llm.staging import staged
from marketlake.llm.textbytes import bounded_slices, mix, powers, shingle_sets

BLOCK_DOCS = 512
SKETCH_DOCS = 16384
SKETCH_BYTES = 1 << 21
"""Sketches meet in blocks of at most about so many documents and bytes."""
BROADCAST_DOCS = 1 << 20
"""Up to so many ids of documents to compare are sent to every task, so that no other text is shuffled."""
COLUMNS = 8192
COMMON_SHARE = 0.002
"""An n-gram in this share of the documents is common; there are at most mean set size / share of them."""
COMMON_LEAST = 100
COMMON_MOST = 1 << 20


@cache
def size_classes(threshold: Fraction) -> tuple[list[int], list[int], list[int]]:
    """First size of each class, and its number of ranges and of ranges that must agree.

    A pair belongs to the class of its larger set, so a set also takes part in the class
    above its own if a partner can be there.
    """
    edges = [1]
    while edges[-1] < 1 << 40:
        edges.append(max(edges[-1] + 1, math.ceil(edges[-1] * max(Fraction(13, 10), 1 / threshold))))
    ranges, agree = [], []
    for top in edges[1:]:
        differ = math.floor(2 * (top - 1) * (1 - threshold) / (1 + threshold))
        spare = math.ceil(differ / 10)
        ranges.append(differ + 1 + spare)
        agree.append(1 + spare)
    return edges, ranges, agree


def blocking_keys(grams: np.ndarray, common: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Keys of a sorted set; two sets that reach the threshold share one at least."""
    if not len(grams):
        return np.zeros(0, np.uint64)
    edges, ranges, agree = size_classes(threshold)
    own = int(np.searchsorted(edges, len(grams), "right")) - 1
    sums = np.append(np.uint64(0), np.cumsum(mix(grams)))
    if len(common):
        rare = common[np.minimum(np.searchsorted(common, grams), len(common) - 1)] != grams
        rare_before = np.append(0, np.cumsum(rare))
    keys = []
    for cls in (own, own + 1):
        if cls > own and math.floor(len(grams) / threshold) < edges[cls]:
            break
        count = ranges[cls]
        starts = (np.arange(1, count, dtype=np.float64) * (2.0**64 / count)).astype(np.uint64)
        cuts = np.concatenate([[0], np.searchsorted(grams, starts), [len(grams)]])
        filled = cuts[1:] > cuts[:-1]
        strong = rare_before[cuts[1:]] > rare_before[cuts[:-1]] if len(common) else filled
        # Less than `agree` ranges may be left out; what is left still holds one that agrees.
        keep = strong if count - strong.sum() < agree[cls] else filled if count - filled.sum() < agree[cls] else np.ones(count, bool)
        salt = powers(0xD6E8FEB86659FD93, count + 1)[1:] + np.uint64(cls)
        keys.append(mix((sums[cuts[1:]] - sums[cuts[:-1]]) ^ salt)[keep])
    return np.concatenate(keys)


def sketch(grams: np.ndarray) -> bytes:
    """Parities of the n-grams by remainder; the number of bits is a power of two, 1.5 times the set at least."""
    if not len(grams):
        return b""
    width = 1 << max(8, (3 * len(grams) // 2).bit_length())
    odd = np.bincount((grams & np.uint64(width - 1)).astype(np.int64), minlength=width) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def _profiles(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_slices(batches):
            sets = list(shingle_sets(batch.column(1), words))
            grams, counts = np.unique(np.concatenate(sets), return_counts=True)
            often = counts >= max(3, int(COMMON_SHARE * len(batch)))
            grams, counts = grams[often].view(np.int64), counts[often]
            blank = [None] * (len(sets) - 1)
            yield pa.record_batch({
                "doc_id": batch.column(0), "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                "print": pa.array(np.array([mix(s).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)),
                "sketch": pa.array([sketch(s) for s in sets], pa.binary()),
                "often": pa.array([*blank, grams], pa.list_(pa.int64())), "counts": pa.array([*blank, counts], pa.list_(pa.int64())),
            })

    return run


def _packed(x: np.ndarray, y: np.ndarray) -> bytes:
    """Two columns of 64-bit values, byte by byte, so that leading bytes take no room."""
    planes = np.concatenate([x.view(np.uint8).reshape(-1, 8), y.view(np.uint8).reshape(-1, 8)], axis=1).T
    return pa.Codec("zstd", compression_level=1).compress(np.ascontiguousarray(planes).tobytes(), asbytes=True)


def _unpacked(body: bytes, count: int) -> tuple[np.ndarray, np.ndarray]:
    planes = np.frombuffer(pa.decompress(body, 16 * count, "zstd", asbytes=True), np.uint8).reshape(16, count).T
    return np.ascontiguousarray(planes[:, :8]).view(np.uint64).ravel(), np.ascontiguousarray(planes[:, 8:]).view(np.int64).ravel()


def _led(keys: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each key once with its least document, and edges that join the others that have it."""
    order = np.lexsort((docs, keys))
    keys, docs = keys[order], docs[order]
    first = np.append(True, keys[1:] != keys[:-1])[: len(keys)]
    leader = docs[first][np.cumsum(first) - 1] if len(keys) else docs
    return keys[first], docs[first], *contract(docs[~first], leader[~first])


def _keys(words: int, threshold: Fraction, common, bits: int):
    """Packed keys with their documents, dealt by the keys' first ``bits``.

    Documents of a slice that share a key are joined here; one of them goes on with it. The
    edges that join them are packed as well, with their number below zero.
    """

    def run(batches):
        for batch in bounded_slices(batches):
            ids = batch.column(0).to_numpy()
            own = [blocking_keys(s, common.value, threshold) for s in shingle_sets(batch.column(1), words)]
            keys, docs, a, b = _led(np.concatenate(own), np.repeat(ids, [len(k) for k in own]))
            cuts = np.searchsorted(keys, np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits))
            cuts = np.concatenate([[0], cuts, [len(keys)]])
            filled = np.flatnonzero(cuts[1:] > cuts[:-1])
            bodies = [_packed(keys[cuts[k] : cuts[k + 1]], docs[cuts[k] : cuts[k + 1]]) for k in filled.tolist()]
            part, count = filled.tolist(), (cuts[1:] - cuts[:-1])[filled].tolist()
            if len(a):
                part, count, bodies = [*part, int(a[0]) % (1 << bits)], [*count, -len(a)], [*bodies, _packed(a, b)]
            yield pa.record_batch({"part": pa.array(part, pa.int32()), "count": pa.array(count, pa.int32()), "body": pa.array(bodies, pa.binary())})

    return run


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edges between documents that share a key, part by part."""
    current, keys, edges = None, [], []

    def close() -> pa.RecordBatch:
        _, _, a, b = _led(*(np.concatenate(x) for x in zip((np.zeros(0, np.uint64), np.zeros(0, np.int64)), *keys, strict=True)))
        a, b = contract(*(np.concatenate(x) for x in zip((a, b), *edges, strict=True)))
        return pa.record_batch({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    for batch in batches:
        for part, count, body in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if part != current:
                yield close()
                current, keys, edges = part, [], []
            x, y = _unpacked(body, abs(count))
            if count > 0:
                keys.append((x, y))
            else:
                edges.append((x.view(np.int64), y))
    yield close()


def _alike(threshold: Fraction):
    """Edges between documents of a pair of blocks whose sketches leave room for a link."""

    def run(table: pa.Table) -> pa.Table:
        docs, side, sizes = (table[c].to_numpy() for c in ("doc", "side", "n_shingles"))
        sketches = [np.frombuffer(x, np.uint64) for x in table["sketch"].to_pylist()]
        width = min(map(len, sketches))
        # Halves of a sketch folded onto each other are the sketch of half the width.
        bits = np.array([np.bitwise_xor.reduce(x.reshape(-1, width), axis=0) for x in sketches])
        left = np.flatnonzero(side <= 1)
        right = left if (side == 0).all() else np.flatnonzero(side == 2)
        columns = np.ascontiguousarray(bits[right].T)
        edges = [(docs[:0], docs[:0])]
        step = max(1, (1 << 18) // max(1, len(right)))
        for start in range(0, len(left), step):
            rows = left[start : start + step]
            apart = np.zeros((len(rows), len(right)), np.int32)
            for k in range(width):
                apart += np.bitwise_count(bits[rows, k][:, None] ^ columns[k])
            most = (sizes[rows][:, None] + sizes[right]) * (threshold.denominator - threshold.numerator) // (threshold.denominator + threshold.numerator)
            x, y = np.nonzero(apart <= most)
            edges.append(contract(docs[rows[x]], docs[right[y]]))
        a, b = contract(*(np.concatenate(x) for x in zip(*edges, strict=True)))
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return run


def _in_blocks(members: DataFrame, parts: str) -> DataFrame:
    """Members in blocks of a size class, once for every pair of blocks ``x, y`` whose sizes can link.

    ``side`` is 0 where a block meets itself, else 1 or 2.
    """
    blocks = members.groupBy("bucket", "cls").agg(F.expr(f"cast(ceil({parts}) as int)").alias("parts"))
    own = members.join(blocks, ["bucket", "cls"]).withColumn("block", F.expr("cls * 1000000 + pmod(xxhash64(doc), parts)").cast("int"))
    listed = blocks.selectExpr("bucket", "cls", "explode(transform(sequence(0, parts - 1), p -> cast(cls * 1000000 + p as int))) as block")
    pairs = listed.alias("l").join(listed.alias("r"), F.expr("l.bucket = r.bucket and l.block <= r.block and r.cls - l.cls <= 1"))
    pairs = pairs.selectExpr("l.bucket as bucket", "l.block as x", "r.block as y")
    sides = pairs.selectExpr("bucket", "x", "y", "explode(if(x = y, array(struct(x as block, 0 as side)), array(struct(x as block, 1 as side), struct(y as block, 2 as side)))) as b")
    sides = sides.selectExpr("bucket", "x", "y", "b.block as block", "b.side as side")
    return own.join(sides, ["bucket", "block"]).drop("block", "parts")


def _sized(members: DataFrame) -> DataFrame:
    """Members of buckets that hold several sets, with their number; one set needs no product."""
    return members.join(members.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1"), "bucket")


def _grams(words: int):
    def run(batches):
        for batch in bounded_slices(batches):
            sets = pa.array([s.tobytes() for s in shingle_sets(batch.column(1), words)], pa.binary())
            yield batch.set_column(1, "grams", sets)

    return run


def overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many n-grams each left set shares with each right set: a product of two incidence matrices."""
    flat = np.concatenate(left + right)
    grams, column, uses = np.unique(flat, return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(left) + len(right)), [len(s) for s in left + right])
    shared = uses[column] > 1
    number = np.cumsum(uses > 1) - 1
    row, column = row[shared], number[column[shared]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    total = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        a, b = np.searchsorted(column, (start, start + COLUMNS))
        matrix = np.zeros((len(left) + len(right), min(COLUMNS, int(column[-1]) + 1 - start)), np.float32)
        matrix[row[a:b], column[a:b] - start] = 1
        total += (matrix[: len(left)] @ matrix[len(left) :].T).astype(np.int64)
    return total


def _links(threshold: Fraction):
    def run(table: pa.Table) -> pa.Table:
        docs, side = table["doc"].to_numpy(), table["side"].to_numpy()
        sets = [np.frombuffer(g, np.uint64) for g in table["grams"].to_pylist()]
        left = np.flatnonzero(side <= 1)
        right = left if (side == 0).all() else np.flatnonzero(side == 2)
        shared = overlaps([sets[k] for k in left], [sets[k] for k in right])
        sizes = np.array([len(s) for s in sets])
        union = sizes[left][:, None] + sizes[right][None, :] - shared
        x, y = np.nonzero((shared * threshold.denominator >= threshold.numerator * union) & (shared > 0))
        a, b = contract(docs[left[x]], docs[right[y]])
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return run


def link_documents(docs: DataFrame, words: int = 5, threshold: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row; the component is its least ``doc_id``."""
    spark = docs.sparkSession
    limit = Fraction(str(threshold))
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    shape = "doc_id bigint, n_shingles bigint, print bigint, sketch binary, often array<bigint>, counts array<bigint>"
    profile = staged(texts.mapInArrow(_profiles(words), shape), "ngram-profiles")

    rows, shingles = profile.agg(F.count("*"), F.coalesce(F.sum("n_shingles"), F.lit(0))).first()
    often = profile.where("often is not null").select(F.explode(F.arrays_zip("often", "counts")).alias("x")).groupBy("x.often").agg(F.sum("x.counts").alias("n"))
    often = often.where(F.col("n") >= max(COMMON_LEAST, COMMON_SHARE * rows)).orderBy(F.desc("n"), "often").limit(COMMON_MOST)
    common = spark.sparkContext.broadcast(np.sort(np.array([r[0] for r in often.collect()], np.int64).view(np.uint64)))

    filled = profile.where("n_shingles > 0 and doc_id is not null").select("doc_id", "n_shingles", "print", "sketch")
    leaders = filled.groupBy("n_shingles", "print").agg(F.min("doc_id").alias("leader"), F.any_value("sketch").alias("sketch"))
    copies = filled.drop("sketch").join(leaders.drop("sketch"), ["n_shingles", "print"]).selectExpr("doc_id as a", "leader as b").where("a <> b")

    # Parts of some half a million keys, and several for each task.
    expected = int(shingles * 3 * (1 - limit) / (1 + limit))
    bits = max((expected >> 19).bit_length(), (4 * int(spark.conf.get("spark.sql.shuffle.partitions"))).bit_length())
    keys = texts.where("doc_id is not null").mapInArrow(_keys(words, limit, common, bits), "part int, count int, body binary")
    near = keys.repartition("part").sortWithinPartitions("part").mapInArrow(_meet, "a bigint, b bigint")
    buckets = connected_components(near)

    members = leaders.join(buckets, leaders.leader == buckets.node).selectExpr("leader as doc", "component as bucket", "n_shingles", "sketch")
    members = members.withColumn("cls", F.floor(F.log(F.col("n_shingles")) / math.log(float(max(Fraction(13, 10), 1 / limit)))).cast("int"))
    members = staged(_sized(members), "ngram-members")
    large = members.where(f"size > {BLOCK_DOCS}").drop("size")
    if not large.isEmpty():
        met = _in_blocks(large, f"greatest(count(*) / {SKETCH_DOCS}, sum(octet_length(sketch)) / {SKETCH_BYTES})")
        alike = connected_components(met.groupBy("bucket", "x", "y").applyInArrow(_alike(limit), "a bigint, b bigint"))
        split = large.drop("bucket").join(alike, large.doc == alike.node).withColumnRenamed("component", "bucket")
        columns = ["doc", "bucket", "cls", "size"]
        members = staged(members.where(f"size <= {BLOCK_DOCS}").select(columns).unionByName(_sized(split).select(columns)), "ngram-split-members")

    small = members.where(f"size <= {BLOCK_DOCS}").selectExpr("doc", "bucket", "0 as x", "0 as y", "0 as side")
    work = small.unionByName(_in_blocks(members.where(f"size > {BLOCK_DOCS}"), f"count(*) / {BLOCK_DOCS}").select(small.columns))

    if members.count() <= BROADCAST_DOCS:
        texts = texts.join(F.broadcast(members.selectExpr("doc as doc_id").distinct()), "doc_id", "left_semi")
    # A repeated id keeps each of its texts' sets as one more row of the block.
    linked = work.join(texts, work.doc == texts.doc_id).select("doc", "text", "bucket", "x", "y", "side")
    linked = linked.mapInArrow(_grams(words), "doc bigint, grams binary, bucket bigint, x int, y int, side int")
    links = linked.groupBy("bucket", "x", "y").applyInArrow(_links(limit), "a bigint, b bigint")
    groups = connected_components(copies.unionByName(links)).withColumnRenamed("node", "doc_id")
    found = profile.select("doc_id", "n_shingles").join(groups, "doc_id", "left")
    return found.select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
