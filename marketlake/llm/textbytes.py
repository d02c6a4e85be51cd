"""Words and word n-grams of whole Arrow batches, hashed with numpy.

Texts stay UTF-8 bytes. Words are runs of non-separator bytes with A-Z lower-cased.
Every word gets a 64-bit polynomial hash taken from prefix sums, so no Python object
is made per word. Such hashes are weak for long words of a regular pattern, so the few long
words are hashed one by one. A null text counts as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
SLICE_BYTES = 1 << 23
LONG_WORD = 128
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_MIX = [np.uint64(x) for x in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)]
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += 32
_powers: dict[int, np.ndarray] = {}


def separator_table(is_separator) -> np.ndarray:
    return np.array([bool(is_separator(byte)) for byte in range(256)])


WHITESPACE = separator_table(lambda b: b == 32 or 9 <= b <= 13)
"""Space, tab, line feed, vertical tab, form feed, carriage return."""
PUNCTUATION = separator_table(lambda b: b < 128 and not chr(b).isalnum())
"""Every ASCII byte that is neither a letter nor a digit."""


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    values = (values ^ (values >> np.uint64(30))) * _MIX[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX[1]
    return values ^ (values >> np.uint64(31))


def powers(base: int, count: int) -> np.ndarray:
    """``base ** 0 .. base ** (count - 1)`` modulo 2**64; the table is kept for chunks of usual size."""
    table = _powers.get(base)
    if table is None or len(table) < count:
        table = np.full(max(count, CHUNK_BYTES + 1), base, dtype=np.uint64)
        table[0] = 1
        np.multiply.accumulate(table, out=table)
        if count <= 4 * CHUNK_BYTES:
            _powers[base] = table
    return table[:count]


def text_chunks(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Byte data and text boundaries, about a megabyte of texts at a time and never a part of one."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if not len(texts):
        return
    bounds = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + CHUNK_BYTES, "right")) - 1)
        yield data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first]
        first = last


def bounded_slices(batches: Iterator[pa.RecordBatch], column: int = 1) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about eight megabytes of text, never a part of one."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        first = 0
        while first < len(batch):
            before = int(ends[first - 1]) if first else 0
            last = max(first + 1, int(np.searchsorted(ends, before + SLICE_BYTES, "right")))
            yield batch.slice(first, last - first)
            first = last


def word_hashes(data: np.ndarray, bounds: np.ndarray, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word in order, and the number of the text that holds it."""
    inside = ~separators[data]
    if not inside.any():
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    after_break = np.ones(len(data) + 1, bool)
    after_break[1:] = ~np.append(inside, False)[:-1]
    after_break[bounds] = True
    begin = np.flatnonzero(inside & after_break[:-1])
    stop = np.flatnonzero(inside & (after_break[1:] | np.append(~inside[1:], True))) + 1
    prefix = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_LOWER[data] + np.uint64(1)) * powers(_BASE, len(data)), out=prefix[1:])
    hashes = (prefix[stop] - prefix[begin]) * powers(_INVERSE, len(data))[begin]
    for k in np.flatnonzero(stop - begin > LONG_WORD).tolist():
        whole = _LOWER[data[begin[k] : stop[k]]].astype(np.uint8).tobytes()
        hashes[k] = int.from_bytes(blake2b(whole, digest_size=8).digest(), "little")
    owner = np.searchsorted(bounds, begin, "right") - 1
    return mix(hashes + (stop - begin).astype(np.uint64)), owner


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words; a shorter, non-empty text is one run."""
    if not len(words):
        return words
    width = min(size, len(words))
    factors = powers(_BASE, size + 2)[1:]
    total = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        total += words[k : len(words) - width + 1 + k] * factors[k]
    return mix(total)


def shingle_sets(texts: pa.Array, size: int, separators: np.ndarray = WHITESPACE) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, in order."""
    for data, bounds in text_chunks(texts):
        words, owner = word_hashes(data, bounds, separators)
        ends = np.searchsorted(owner, np.arange(len(bounds)))
        for k in range(len(bounds) - 1):
            yield np.unique(shingles(words[ends[k] : ends[k + 1]], size))
