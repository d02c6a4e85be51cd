"""Token-id files: one id array for many documents, with Elias-Fano coded boundaries.

A file set is a folder of Parquet files. Each row is a block: the ids of consecutive
documents in one array, the document ids, and the ends of the documents as an Elias-Fano
sequence. That keeps the low bits of each end in a packed array and the high bits as a
unary bit string, about 2 + log2(ids / documents) bits a document. Spark's committer
writes the blocks, so retried tasks leave no halves and any store works.

Documents are in ascending ``doc_id`` order, ties by text, a null id first. A null or
empty text has only the end id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.bpe import known_words, split_words

BLOCK_IDS = 1 << 20
SELECT_STEP = 64
BLOCKS = (
    "part int, part_start bigint, doc_ids array<bigint>, n_docs int, n_ids bigint, low_bits int, "
    "low binary, high binary, hints binary, ids binary"
)


def elias_fano(ends: np.ndarray) -> dict:
    """Code a non-decreasing sequence of non-negative integers."""
    count, top = len(ends), int(ends[-1]) if len(ends) else 0
    low_bits = max(0, (top // max(count, 1)).bit_length() - 1)
    ends = ends.astype(np.int64)
    low = ((ends[:, None] >> np.arange(low_bits)) & 1).astype(np.uint8)
    ones = (ends >> low_bits) + np.arange(count)
    high = np.zeros(int(ones[-1]) + 1 if count else 0, np.uint8)
    high[ones] = 1
    return {
        "low_bits": low_bits, "low": np.packbits(low.ravel(), bitorder="little").tobytes(),
        "high": np.packbits(high, bitorder="little").tobytes(), "hints": ones[::SELECT_STEP].astype("<u4").tobytes(),
    }


class Boundaries:
    """Read single ends of an Elias-Fano sequence, or all of them."""

    def __init__(self, count: int, low_bits: int, low: bytes, high: bytes, hints: bytes) -> None:
        self.count, self.low_bits = count, low_bits
        self._low, self._high = np.frombuffer(low, np.uint8), np.frombuffer(high, np.uint8)
        self._hints = np.frombuffer(hints, "<u4")

    def select(self, k: int) -> int:
        """The end of document ``k``: a hint leads near its one bit, a short scan finds it."""
        if not 0 <= k < self.count:
            raise IndexError(k)
        bit, left = int(self._hints[k // SELECT_STEP]), k % SELECT_STEP
        byte, skip = divmod(bit, 8)
        while True:
            ones = np.flatnonzero(np.unpackbits(self._high[byte : byte + 64], bitorder="little")[skip:])
            if left < len(ones):
                place = byte * 8 + skip + int(ones[left])
                break
            left, byte, skip = left - len(ones), byte + 64, 0
        first = k * self.low_bits
        bits = np.unpackbits(self._low[first // 8 : (first + self.low_bits) // 8 + 1], bitorder="little")[first % 8 :][: self.low_bits]
        return (place - k << self.low_bits) | sum(int(b) << n for n, b in enumerate(bits))

    def span(self, k: int) -> tuple[int, int]:
        """Where document ``k`` starts and ends."""
        return self.select(k - 1) if k else 0, self.select(k)

    def all(self) -> np.ndarray:
        ones = np.flatnonzero(np.unpackbits(self._high, bitorder="little"))[: self.count]
        bits = np.unpackbits(self._low, bitorder="little")[: self.count * self.low_bits].reshape(self.count, self.low_bits)
        low = (bits.astype(np.int64) << np.arange(self.low_bits)).sum(axis=1) if self.low_bits else 0
        return (ones - np.arange(self.count) << self.low_bits) | low


def write_token_files(docs: DataFrame, path: str, definition: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every text and write the blocks to ``path``, which must not exist.

    Documents are range-partitioned by id, so each task codes one stretch of the order.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        known, part = known_words(definition), TaskContext.get().partitionId()
        end, start, doc_ids, ids, ends = np.array([end_id], "<u4").tobytes(), 0, [], [], [0]

        def close():
            block = {"part": part, "part_start": start, "doc_ids": doc_ids, "n_docs": len(doc_ids), "n_ids": ends[-1], "ids": b"".join(ids)}
            return pa.RecordBatch.from_pylist([block | elias_fano(np.array(ends[1:]))], schema)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                find, add = known.ids.get, known.add
                parts = [find(word) or add(word) for word in split_words(text.as_py() or "")]
                own = b"".join(parts) + end
                doc_ids.append(doc_id)
                ids.append(own)
                ends.append(ends[-1] + len(own) // 4)
                if ends[-1] >= BLOCK_IDS:
                    yield close()
                    start, doc_ids, ids, ends = start + ends[-1], [], [], [0]
        if doc_ids:
            yield close()

    schema = pa.schema([
        ("part", pa.int32()), ("part_start", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("n_docs", pa.int32()), ("n_ids", pa.int64()),
        ("low_bits", pa.int32()), ("low", pa.binary()), ("high", pa.binary()), ("hints", pa.binary()), ("ids", pa.binary()),
    ])
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text"))
    tie = F.xxhash64("text")
    ordered = rows.repartitionByRange(parts, F.col("id"), tie).sortWithinPartitions("id", tie)
    ordered.mapInArrow(encode, BLOCKS).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids``: each document's ids and the number of ids before it."""
    blocks = spark.read.schema(BLOCKS).parquet(path)
    # One row for each part that wrote: as many as there were tasks.
    sizes = blocks.groupBy("part").agg(F.sum("n_ids").alias("size"))
    offsets = sizes.selectExpr("part", "sum(size) over (order by part) - size as part_before")

    def read(batches):
        for batch in batches:
            for b in batch.to_pylist():
                bounds = Boundaries(b["n_docs"], b["low_bits"], b["low"], b["high"], b["hints"])
                ends = bounds.all()
                starts = np.append(0, ends[:-1])
                yield pa.record_batch({
                    "doc_id": pa.array(b["doc_ids"], pa.int64()), "start": pa.array(starts + b["part_start"] + b["part_before"]),
                    "n_tokens": pa.array(ends - starts),
                    "ids": pa.array([b["ids"][4 * x : 4 * y] for x, y in zip(starts.tolist(), ends.tolist(), strict=True)], pa.binary()),
                })

    return blocks.join(F.broadcast(offsets), "part").mapInArrow(read, "doc_id bigint, start bigint, n_tokens bigint, ids binary")
