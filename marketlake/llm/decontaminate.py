"""Find benchmark items inside documents by MinHash containment search.

An item counts as leaked into a document that holds at least ``threshold`` of the item's
distinct word shingles. Items are partitioned by size. In a partition whose largest item
has m shingles, each item keeps its ``floor((1 - threshold) * m) + 1`` smallest shingle
hashes as its sketch: a document that misses every one of them misses too much of the item.
So, unlike a sketch of the document, the search loses no leak however long the document
is. Documents that hold a sketch hash are verified by the exact overlap.

Letter case, punctuation and white space do not matter. A text shorter than a shingle is
one shingle, the whole of it; a text without words is in nothing and holds nothing.
Repeated items and documents are each reported. Null ids are kept as null.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.textbytes import PUNCTUATION, shingle_sets

BLOCK_SHINGLES = 1 << 20
"""Most item shingles that are broadcast at once (8 MB); more items take more passes."""


def needed(size: int, threshold: float) -> int:
    """How many of ``size`` shingles make the threshold."""
    return max(1, math.ceil(round(threshold * size, 9)))


def item_sketches(items: list[np.ndarray], threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Sorted sketch hashes of all items, and the item of each."""
    sizes = np.array([len(s) for s in items])
    hashes, owners = [], []
    for cls in np.unique(np.frexp(sizes[sizes > 0])[1]):
        members = np.flatnonzero((sizes > 0) & (np.frexp(sizes)[1] == cls))
        largest = int(sizes[members].max())
        length = largest - needed(largest, threshold) + 1
        for k in members:
            hashes.append(items[k][:length])
            owners.append(np.full(len(hashes[-1]), k))
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    flat, owner = np.concatenate(hashes), np.concatenate(owners)
    order = np.argsort(flat, kind="stable")
    return flat[order], owner[order]


def _sets(texts: pa.Array, words: int):
    return shingle_sets(pc.utf8_lower(texts), words, PUNCTUATION)


def _item_blocks(items: DataFrame, words: int, threshold: float) -> Iterator[Broadcast]:
    """Blocks of bounded size: item ids, shingle sets, and their sketches."""

    def item_sets(batches):
        for batch in batches:
            sets = list(_sets(batch.column(1), words))
            yield pa.record_batch({"item_id": batch.column(0), "size": pa.array([len(s) for s in sets], pa.int64()), "grams": pa.array([s.tobytes() for s in sets], pa.binary())})

    sets = items.select(F.col("item_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(item_sets, "item_id bigint, size bigint, grams binary").where("size > 0")
    total = sets.agg(F.sum("size")).first()[0] or 0
    # Twice the blocks that would do on average, as hashing deals items unevenly.
    blocks = 1 if total <= BLOCK_SHINGLES else 2 * -(-total // BLOCK_SHINGLES)
    for block in range(blocks):
        own = sets.where(F.pmod(F.xxhash64("item_id", "grams"), F.lit(blocks)) == block).collect()
        grams = [np.frombuffer(r["grams"], np.uint64) for r in own]
        yield items.sparkSession.sparkContext.broadcast(([r["item_id"] for r in own], grams, *item_sketches(grams, threshold)))


def _held(own: np.ndarray, block: tuple, threshold: float) -> Iterator[tuple[int, int, int]]:
    """Items of a block that a document's shingle set holds: item id, shared shingles, item shingles."""
    ids, grams, hashes, owners = block
    if not len(own) or not len(hashes):
        return
    hit = own[np.minimum(np.searchsorted(own, hashes), len(own) - 1)] == hashes
    for k in np.unique(owners[hit]).tolist():
        shared = int((own[np.minimum(np.searchsorted(own, grams[k]), len(own) - 1)] == grams[k]).sum())
        if shared >= needed(len(grams[k]), threshold):
            yield ids[k], shared, len(grams[k])


def find_leaks(docs: DataFrame, items: DataFrame, words: int = 5, threshold: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, item_id, shared, item_shingles`` for each document and item that it holds.

    ``items`` has ``item_id`` and ``text``. Items are taken in blocks of bounded size; each
    block passes all documents.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text"))

    def search(shared):
        def run(batches):
            for batch in batches:
                sets = _sets(batch.column(1), words)
                out = [(doc_id, *found) for doc_id, own in zip(batch.column(0).to_pylist(), sets, strict=True) for found in _held(own, shared.value, threshold)]
                if out:
                    yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*out, strict=True)], ["doc_id", "item_id", "shared", "item_shingles"])

        return run

    shape = "doc_id bigint, item_id bigint, shared bigint, item_shingles bigint"
    return reduce(DataFrame.unionByName, [texts.mapInArrow(search(b), shape) for b in _item_blocks(items, words, threshold)])


def without_leaks(docs: DataFrame, items: DataFrame, words: int = 5, threshold: float = 0.8, text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns, whose text holds no item."""
    place = docs.columns.index(text_col)

    def search(shared):
        def run(batches):
            for batch in batches:
                yield batch.filter(pa.array([not any(_held(own, shared.value, threshold)) for own in _sets(batch.column(place), words)], pa.bool_()))

        return run

    return reduce(lambda rows, b: rows.mapInArrow(search(b), docs.schema), _item_blocks(items, words, threshold), docs)
