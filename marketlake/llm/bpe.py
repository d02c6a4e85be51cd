"""BPE encoding and decoding through a table of distinct words.

White space separates words for the tokenizer, and so does the step from a letter or digit
(as the tokenizer sees it, in lower case) to the punctuation behind it, so a text's ids are
the ids of these units joined in order.
Texts are packed: a pack holds the distinct units of some documents and, for each place,
the number of its unit. The units of all packs are brought together by value, so each
distinct one is encoded once, and their ids are joined back to the packs by number.
Decoding joins ids to the pieces of the vocabulary.

A null or empty text has no ids and decodes to an empty text. Repeated rows and ids are
kept as they are.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

PACK_CHARS = 1 << 24
KNOWN_WORDS = 1 << 19
FLUSH_UNITS = 1 << 19
_PLAIN_SPACE = re.compile(r"[ \t\n\v\f\r]+")
_CONTROL_SEPARATORS = "\x1c\x1d\x1e\x1f"
_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


def split_words(text: str) -> list[str]:
    """Words between white space, as the tokenizer's ``\\s`` sees it.

    ``str.split`` also splits at four control characters that the tokenizer keeps.
    """
    if any(c in text for c in _CONTROL_SEPARATORS):
        return [w for w in _PLAIN_SPACE.split(text) if w]
    return text.split()


def load_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def read_definition(path: str) -> str:
    """The JSON of a tokenizer, read where the session starts and sent to the tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def word_units(word: str) -> tuple[str, ...]:
    """The word without its closing punctuation, and that; ASCII letters lower-cased.

    A word that may hold a special token's string stays whole.
    """
    if word.isalpha():
        return (word.lower() if word.isascii() else word,)
    if "<|" in word:
        return (word,)
    stem = word.rstrip(_PUNCTUATION)
    tail = word[len(stem) :]
    # In lower case a letter may end in a combining mark, which belongs to the punctuation.
    if stem and not stem[-1].lower()[-1].isalnum():
        return (word,)
    stem = stem.lower() if stem.isascii() else stem
    return (stem, tail) if stem and tail else (stem or tail,)


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class UnitEncoder:
    """Ids of single units as little-endian unsigned 32-bit integers."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = load_tokenizer(definition)
        # Byte-level vocabularies write each byte as a printable character, the others from 256 on.
        plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
        others = iter(range(256, 512))
        self._bytes = {b: b if b in plain else next(others) for b in range(256)}
        self._direct = all(self._model(w) == self._whole(w) for w in ("word", "tést", "日本", "ß"))

    def _whole(self, unit: str) -> list[int]:
        return self._tokenizer.encode(unit, add_special_tokens=False).ids

    def _model(self, unit: str) -> list[int]:
        return [t.id for t in self._tokenizer.model.tokenize(unit.encode().decode("latin-1").translate(self._bytes))]

    def __call__(self, unit: str) -> bytes:
        if self._direct and unit.isalpha():
            plain = unit.lower() if unit.isascii() else self._tokenizer.normalizer.normalize_str(unit)
            # Letters alone are one piece for the model; no need to go through the whole tokenizer.
            if plain.isalpha():
                return _packed(self._model(plain))
        return _packed(self._whole(unit))


class KnownWords:
    """Ids of words and of their units, kept for those seen last.

    A word that comes capitalized or with other punctuation is encoded once.
    """

    def __init__(self, encoder: UnitEncoder, most: int = KNOWN_WORDS) -> None:
        self.ids: dict[str, bytes] = {}
        self._encoder, self._most = encoder, most

    def add(self, word: str) -> bytes:
        """Encode a word that ``ids`` lacks. A full table loses the quarter that came first."""
        if len(self.ids) + 3 > self._most:  # a word has two units at most
            for old in list(islice(self.ids, self._most // 4 + 1)):
                del self.ids[old]
        coded = b""
        for unit in word_units(word):
            own = self.ids.get(unit)
            if own is None:
                own = self.ids[unit] = self._encoder(unit)
            coded += own
        self.ids[word] = coded
        return coded


@lru_cache(maxsize=1)
def known_words(definition: str) -> KnownWords:
    """One table for all tasks of a Python worker."""
    return KnownWords(unit_encoder(definition))


@lru_cache(maxsize=1)
def unit_encoder(definition: str) -> UnitEncoder:
    """One encoder for all tasks of a Python worker."""
    return UnitEncoder(definition)


def _packs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def close():
        flat = np.concatenate([np.zeros(0, np.uint32), *places])
        # Low halves and high halves apart: frequent units come early, so high halves are mostly zero.
        planes = np.concatenate([flat.astype("<u2"), (flat >> 16).astype("<u2")]).tobytes()
        return pa.record_batch({
            "ids": pa.array([ids]), "lengths": pa.array([[len(p) for p in places]], pa.list_(pa.int64())),
            "places": pa.array([pa.Codec("zstd", compression_level=9).compress(planes, asbytes=True)], pa.binary()), "units": pa.array([list(numbers)], pa.list_(pa.string())),
        })

    numbers: dict[str, int] = {}
    words: dict[str, tuple[int, ...]] = {}
    ids: list = []
    places: list[np.ndarray] = []
    chars = 0
    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            text = text.as_py() or ""
            own: list[int] = []
            for word in split_words(text):
                found = words.get(word)
                if found is None:
                    found = words[word] = tuple([numbers.setdefault(u, len(numbers)) for u in word_units(word)])
                own += found
            places.append(np.array(own, np.uint32))
            ids.append(doc_id)
            chars += len(text) + 64
            if chars >= PACK_CHARS:
                yield close()
                numbers, words, ids, places, chars = {}, {}, [], [], 0
    if ids:
        yield close()


def piece_table(spark: SparkSession, definition: str) -> DataFrame:
    """``id, piece`` of the whole vocabulary, added tokens included; its size is the vocabulary's."""
    vocabulary = load_tokenizer(definition).get_vocab(with_added_tokens=True)
    return spark.createDataFrame([(i, piece) for piece, i in vocabulary.items()], "id int, piece string")


def decode_ids(rows: DataFrame, pieces: DataFrame, key: str, ids: str = "ids") -> DataFrame:
    """``key, text``: the pieces of each row's ids, joined by blanks. ``key`` must be unique."""
    parts = rows.select(key, F.posexplode(ids).alias("at", "id")).join(F.broadcast(pieces), "id")
    joined = parts.groupBy(key).agg(F.array_sort(F.collect_list(F.struct("at", "piece"))).alias("parts"))
    return joined.select(key, F.array_join("parts.piece", " ").alias("text"))


def encode_documents(docs: DataFrame, definition: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, ids binary, decoded string`` for each row; ids are little-endian unsigned 32-bit integers."""
    shape = "ids array<bigint>, lengths array<bigint>, places binary, units array<string>"
    packs = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string")).mapInArrow(_packs, shape)
    packs = packs.withColumn("pack", F.xxhash64("ids", "lengths", "places")).withColumn("n_units", F.size("units"))
    pieces = docs.sparkSession.sparkContext.broadcast({r["id"]: r["piece"] for r in piece_table(docs.sparkSession, definition).collect()})

    def encode(batches):
        # Equal units are neighbours. Their ids go back in one row for each pack and half a million units.
        encoder, parts, rows = unit_encoder(definition), [], 0

        def close():
            pack, at = (np.concatenate([p[k] for p in parts]) for k in (0, 1))
            ids = pa.concat_arrays([p[2] for p in parts])
            order = np.lexsort((at, pack))
            cuts = np.flatnonzero(np.append(True, np.diff(pack[order]) != 0)).tolist() + [len(order)]
            for a, b in zip(cuts, cuts[1:], strict=False):
                own = order[a:b]
                coded = ids.take(pa.array(own)).to_pylist()
                sizes = np.array([len(c) // 4 for c in coded], "<u4").tobytes()
                body = at[own].astype("<u4").tobytes() + sizes + b"".join(coded)
                yield pa.record_batch({
                    "pack": pa.array([pack[own[0]]]), "n": pa.array([b - a], pa.int32()), "bytes": pa.array([len(body)], pa.int32()),
                    "coded": pa.array([pa.compress(body, "zstd", asbytes=True)], pa.binary()),
                })

        for batch in batches:
            units = batch.column(2).dictionary_encode()
            ids = pa.array([encoder(u) for u in units.dictionary.to_pylist()], pa.binary())
            parts.append((batch.column(0).to_numpy(), batch.column(1).to_numpy(), ids.take(units.indices)))
            rows += len(batch)
            if rows >= FLUSH_UNITS:
                yield from close()
                parts, rows = [], 0
        if rows:
            yield from close()

    units = packs.select("pack", F.posexplode("units").alias("at", "unit")).repartition("unit").sortWithinPartitions("unit")
    table = units.mapInArrow(encode, "pack bigint, n int, bytes int, coded binary")
    found = table.groupBy("pack").agg(F.collect_list(F.struct("n", "bytes", "coded")).alias("found"))

    def unit_ids(found: list[dict], size: int) -> list[bytes | None]:
        out: list[bytes | None] = [None] * size
        for part in found:
            body, n = pa.decompress(part["coded"], part["bytes"], "zstd", asbytes=True), part["n"]
            at, sizes = np.frombuffer(body, "<u4", n).tolist(), np.frombuffer(body, "<u4", n, 4 * n)
            ends = (8 * n + 4 * np.cumsum(np.append(0, sizes.astype(np.int64)))).tolist()
            for k, start, stop in zip(at, ends, ends[1:], strict=False):
                out[k] = body[start:stop]
        return out

    def assemble(batches):
        for batch in batches:
            for row in range(len(batch)):
                ids, lengths, places, size, found = (batch.column(k)[row] for k in range(5))
                coded = unit_ids(found.as_py() or [], size.as_py())
                if None in coded:
                    raise ValueError("the documents changed while they were read; write them to a table first")
                texts = [" ".join([pieces.value[i] for i in np.frombuffer(c, "<u4").tolist()]) for c in coded]
                lengths = lengths.as_py()
                planes = np.frombuffer(pa.decompress(places.as_py(), 4 * sum(lengths), "zstd", asbytes=True), "<u2").astype(np.uint32)
                flat = planes[: len(planes) // 2] | planes[len(planes) // 2 :] << 16
                ends = np.cumsum([0, *lengths]).tolist()
                for first in range(0, len(lengths), 1000):
                    own = [flat[a:b].tolist() for a, b in zip(ends[first : first + 1000], ends[first + 1 : first + 1001], strict=False)]
                    yield pa.record_batch({
                        id_col: ids.values[first : first + 1000], "ids": pa.array([b"".join([coded[p] for p in o]) for o in own], pa.binary()),
                        "decoded": pa.array([" ".join([texts[p] for p in o if texts[p]]) for o in own], pa.string()),
                    })

    matched = packs.select("pack", "ids", "lengths", "places", "n_units").join(found, "pack", "left")
    return matched.select("ids", "lengths", "places", "n_units", "found").mapInArrow(assemble, f"{id_col} bigint, ids binary, decoded string")


def summarize(encoded: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``n_tokens`` and the SHA-256 of ids and decoded text."""
    return encoded.select(
        id_col, (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"),
    )


