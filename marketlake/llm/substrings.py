"""Remove every byte that a string of a given length covers which also starts earlier.

"Earlier" is a smaller document id, or the same document and a smaller place; strings never
cross documents and overlapping copies count. What counts is the input, not what is left.

1. Every string of 100 bytes picks an anchor among its 24-byte pieces, the one with the
   least hash. Equal strings pick the same anchor, and neighbours mostly share theirs, so
   a text becomes a few segments: runs of strings with one anchor.
2. A segment that equals an earlier one (anchor and content, two 64-bit hashes) is removed
   whole. Of the others, those whose anchor occurs with other content go on with their bytes.
3. Segments with equal anchors meet in a task. There all suffixes are sorted by merging:
   two suffixes are compared by a binary search for their common extension on prefix
   polynomial hashes. Neighbours that agree in 100 bytes are copies; their bytes are
   compared as well, so a hash collision changes nothing. The same sort runs before the
   shuffle, so each task sends a very common string once.

A null or empty text has no bytes. A null id comes first. Rows that share an id are ordered
by a hash of the text; rows that are equal in both are one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.textbytes import mix, powers, text_chunks

PIECE = 24
SORT_BYTES = 1 << 20
_BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F)
_PLACE_BITS = np.uint64(31)
_SEGMENTS = "key bigint, doc bigint, tie bigint, start int, stop int, content binary"


class PrefixHashes:
    """Hashes of any substrings of a buffer, each in constant time."""

    def __init__(self, data: np.ndarray, base: int) -> None:
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(base, len(data)), out=self._sums[1:])
        self._shift = powers(pow(base, -1, 1 << 64), len(data) + 1)

    def of(self, start: np.ndarray, length) -> np.ndarray:
        return (self._sums[start + length] - self._sums[start]) * self._shift[start]


def anchored_runs(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of string starts with one anchor: text number, first and last start in the buffer, hashes of anchor and content."""
    piece = min(PIECE, length)
    if len(data) < length:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2
    places = np.arange(len(data) - piece + 1)
    hashes = mix(PrefixHashes(data, _BASES[0]).of(places, piece))
    least = (hashes >> _PLACE_BITS << _PLACE_BITS) | places.astype(np.uint64)
    width, window = 1, length - piece + 1
    while 2 * width <= window:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < window:
        least = np.minimum(least[: len(least) - (window - width)], least[window - width :])
    anchor = (least & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))).astype(np.int64)
    starts = np.concatenate([np.arange(a, b - length + 1) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)])
    if not len(starts):
        return (starts,) * 3 + (np.zeros(0, np.uint64),) * 2
    text = np.searchsorted(bounds, starts, "right") - 1
    new = np.append(True, (anchor[starts][1:] != anchor[starts][:-1]) | (text[1:] != text[:-1]))
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(starts)) - 1
    begin, end = starts[first], starts[last]
    content = PrefixHashes(data, _BASES[1]).of(begin, end - begin + length) + (end - begin).astype(np.uint64)
    return text[first], begin, end, hashes[anchor[begin]], mix(content)


def common_extension(hashes: PrefixHashes, x: np.ndarray, y: np.ndarray, length: int) -> np.ndarray:
    """How many bytes, ``length`` at most, the suffixes at x and y have in common."""
    low, high = np.zeros(len(x), np.int64), np.full(len(x), length)
    for _ in range(length.bit_length()):
        middle = (low + high + 1) // 2
        same = hashes.of(x, middle) == hashes.of(y, middle)
        low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
    return low


def sort_suffixes(data: np.ndarray, starts: np.ndarray, length: int, base: int = _BASES[0]) -> np.ndarray:
    """Order of the suffixes at ``starts`` by their first ``length`` bytes; equal ones keep their order.

    Suffixes are first dealt into classes by up to eight bytes; each class is merge-sorted,
    all classes at once.
    """
    hashes, size = PrefixHashes(data, base), len(starts)
    head = np.zeros(size, np.uint64)
    for k in range(min(8, length)):
        head = (head << np.uint64(8)) | data[starts + k]
    order = np.argsort(head, kind="stable")
    head = head[order]
    class_start, class_end = np.searchsorted(head, head), np.searchsorted(head, head, "right")
    run, slots = 1, np.arange(size)
    largest = int((class_end - class_start).max(initial=0))
    while run < largest:
        number = (slots - class_start) // run
        other = np.minimum(class_start + (number ^ 1) * run, class_end)
        low, high = other.copy(), np.minimum(other + run, class_end)
        search = np.flatnonzero(low < high)
        while len(search):
            middle = (low[search] + high[search]) // 2
            x, y = starts[order[search]], starts[order[middle]]
            same = common_extension(hashes, x, y, length)
            whole = same == length
            step = np.where(whole, 0, same)
            # Equal suffixes of the left run stand before those of the right one.
            after = np.where(whole, number[search] % 2 == 1, data[y + step] < data[x + step])
            low[search] = np.where(after, middle + 1, low[search])
            high[search] = np.where(after, high[search], middle)
            search = search[low[search] < high[search]]
        target = class_start + (number & ~1) * run + (slots - class_start - number * run) + (low - other)
        merged = np.empty_like(order)
        merged[target] = order
        order, run = merged, 2 * run
    return order


def repeated_starts(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Which of the strings at ``starts`` equal one that stands before them in ``starts``."""
    offsets = np.arange(length)
    for base in _BASES:
        order = sort_suffixes(data, starts, length, base)
        x, y = starts[order[:-1]], starts[order[1:]]
        equal = common_extension(PrefixHashes(data, base), x, y, length) == length
        pairs = np.flatnonzero(equal)
        if all((data[x[p, None] + offsets] == data[y[p, None] + offsets]).all() for p in np.array_split(pairs, len(pairs) // 50_000 + 1)):
            out = np.zeros(len(starts), bool)
            out[order[1:][equal]] = True
            return out
    raise ArithmeticError("three hash bases collide on the same texts")


def mark_segments(contents: list[bytes], length: int) -> list[np.ndarray]:
    """For each segment in order, which of its strings stand in an earlier segment or before in its own."""
    known: dict[bytes, int] = {}
    fresh = [known.setdefault(c, k) == k for k, c in enumerate(contents)]
    own = [c for c, new in zip(contents, fresh, strict=True) if new]
    data = np.frombuffer(b"".join(own), np.uint8)
    counts = np.array([len(c) - length + 1 for c in own], np.int64)
    begins = np.cumsum([0] + [len(c) for c in own])[:-1]
    ends = np.cumsum(counts)
    starts = np.arange(int(ends[-1]) if len(ends) else 0) + np.repeat(begins - (ends - counts), counts)
    marks = iter(np.split(repeated_starts(data, starts, length), ends[:-1])) if len(own) else iter(())
    return [next(marks) if new else np.ones(len(c) - length + 1, bool) for c, new in zip(contents, fresh, strict=True)]


def _runs(marks: np.ndarray) -> Iterator[tuple[int, int]]:
    edges = np.flatnonzero(np.diff(np.concatenate([[0], marks.view(np.int8), [0]])))
    yield from zip(edges[::2].tolist(), (edges[1::2] - 1).tolist(), strict=True)


def _judge(rows: list[tuple], length: int, last: bool) -> pa.RecordBatch:
    """Runs of repeated strings, without content, and unless this is the last pass the other runs with theirs."""
    rows.sort(key=lambda r: r[1:4])
    out = []
    for (key, doc, tie, start, content), marks in zip(rows, mark_segments([r[4] for r in rows], length), strict=True):
        out += [(start + a, doc, tie, start + a, start + b, None) for a, b in _runs(marks)]
        if not last:
            out += [(key, doc, tie, start + a, start + b, content[a : b + length]) for a, b in _runs(~marks)]
    return _batch(out)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64()] * 3 + [pa.int32()] * 2 + [pa.binary()]
    columns = list(zip(*rows, strict=True)) or [[]] * 6
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], ["key", "doc", "tie", "start", "stop", "content"])


def remove_repeats(docs: DataFrame, length: int = 100, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_bytes, removed, kept`` for every row.

    ``removed`` lists the removed stretches as ``start, stop`` byte offsets, stop excluded;
    ``kept`` holds the other bytes, which need not be valid text.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    lowest = -(1 << 63)
    doc = F.coalesce(F.col(id_col).cast("bigint"), F.lit(lowest))
    unique = docs.groupBy(doc.alias("doc")).count().where("count > 1").isEmpty()
    texts = docs.select(doc.alias("doc"), (F.lit(0).cast("bigint") if unique else F.xxhash64(text)).alias("tie"), text.alias("text"))

    def find_runs(batches):
        for batch in batches:
            done = 0
            for data, bounds in text_chunks(batch.column(2)):
                own = batch.slice(done, len(bounds) - 1)
                done += len(bounds) - 1
                number, first, last, anchor, content = anchored_runs(data, bounds, length)
                begin = bounds[number]
                yield pa.record_batch({
                    "key": pa.array(anchor.view(np.int64)), "content": pa.array(content.view(np.int64)), "doc": own.column(0).take(pa.array(number)), "tie": own.column(1).take(pa.array(number)),
                    "start": pa.array((first - begin).astype(np.int32)), "stop": pa.array((last - begin).astype(np.int32)),
                })

    def cut(batches):
        rows, size = [], 0
        for batch in batches:
            copied = []
            for row in batch.to_pylist():
                data, marks = row["text"].encode(), np.zeros(len(row["text"].encode()), bool)
                for x in row["runs"]:
                    if x["copy"]:
                        marks[x["start"] : x["stop"] + 1] = True
                        continue
                    rows.append((x["key"], row["doc"], row["tie"], x["start"], data[x["start"] : x["stop"] + length]))
                    size += len(rows[-1][4])
                copied += [(row["doc"] ^ a, row["doc"], row["tie"], a, b, None) for a, b in _runs(marks)]
                if size >= SORT_BYTES:
                    yield _judge(rows, length, last=False)
                    rows, size = [], 0
            yield _batch(copied)
        yield _judge(rows, length, last=False)

    def compare(batches):
        # Rows come sorted by anchor; a chunk ends only between anchors.
        rows, size, key = [], 0, None
        for batch in batches:
            known = batch.filter(pc.is_null(batch["content"]))
            yield known
            for row in batch.filter(pc.is_valid(batch["content"])).to_pylist():
                if size >= SORT_BYTES and row["key"] != key:
                    yield _judge(rows, length, last=True)
                    rows, size = [], 0
                key = row["key"]
                rows.append((key, row["doc"], row["tie"], row["start"], row["content"]))
                size += len(row["content"])
        yield _judge(rows, length, last=True)

    runs = texts.mapInArrow(find_runs, "key bigint, content bigint, doc bigint, tie bigint, start int, stop int")
    order = "partition by key order by content, doc, tie, start"
    judged = runs.selectExpr(
        "*", f"coalesce(lag(content) over ({order}) = content, false) as copy",
        f"first(content) over ({order} rows between unbounded preceding and unbounded following) <> last(content) over ({order} rows between unbounded preceding and unbounded following) as mixed",
    ).where("copy or mixed")
    listed = judged.groupBy("doc", "tie").agg(F.collect_set(F.struct("key", "start", "stop", "copy")).alias("runs"))
    pieces = texts.join(listed, ["doc", "tie"]).dropDuplicates(["doc", "tie"]).mapInArrow(cut, _SEGMENTS)
    copies = pieces.repartition("key").sortWithinPartitions("key").mapInArrow(compare, _SEGMENTS)
    found = copies.groupBy("doc", "tie").agg(F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("runs"))

    def remove(batches):
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                data, spans = row["text"].encode(), []
                for x in row["runs"] or []:
                    if spans and x["start"] <= spans[-1]["stop"]:
                        spans[-1]["stop"] = max(spans[-1]["stop"], x["stop"] + length)
                    else:
                        spans.append({"start": x["start"], "stop": x["stop"] + length})
                places = [0, *(p for s in spans for p in (s["start"], s["stop"])), len(data)]
                kept = b"".join(data[a:b] for a, b in zip(places[::2], places[1::2], strict=True))
                out.append({"doc_id": None if row["doc"] == lowest else row["doc"], "n_bytes": len(data), "removed": spans, "kept": kept})
            yield pa.RecordBatch.from_pylist(out, schema)

    schema = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("removed", pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))), ("kept", pa.binary())])
    shape = "doc_id bigint, n_bytes bigint, removed array<struct<start: bigint, stop: bigint>>, kept binary"
    return texts.join(found, ["doc", "tie"], "left").mapInArrow(remove, shape)
