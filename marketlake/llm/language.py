"""Language identification by fusing evidence from a text and from where it was found.

The posterior of each language is the product of
- the likelihood of the text, from byte trigrams of labelled texts,
- the language that the markup declares,
- the language that the address suffix suggests, and
- a prior of the host: the languages of all its texts, smoothed towards those of its
  domain, and these towards all texts. Grouped aggregation over all rows counts them.

A text without letters, or one that is likelier as noise than in any known language, is
``und`` and not kept. Missing evidence (null or unknown values) changes nothing. Each row
is judged by itself; equal rows get equal answers.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.staging import staged
from marketlake.llm.textbytes import text_chunks

BUCKETS = 1 << 13
UNKNOWN = "und"
SUFFIX_LANGUAGES = {"at": "de", "ch": "de", "de": "de", "es": "es", "fr": "fr", "mx": "es", "uk": "en", "us": "en"}
"""Main language of country suffixes."""
_FOLD = np.array([ord(chr(b).lower()) if chr(b).isalpha() or b >= 128 else 32 for b in range(128)] + list(range(128, 256)), np.uint32)


@dataclass(frozen=True)
class LanguageModel:
    """Log probability of each trigram bucket in each language, the last column for noise."""

    languages: list[str]
    table: np.ndarray


def _trigrams(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of each letter with its neighbours, and its text; beyond a text's ends stand blanks."""
    here = _FOLD[data]
    before, after = np.full_like(here, 32), np.full_like(here, 32)
    before[1:], after[:-1] = here[:-1], here[1:]
    filled = bounds[1:] > bounds[:-1]
    before[bounds[:-1][filled]] = after[bounds[1:][filled] - 1] = 32
    mixed = before * np.uint32(0x9E3779B1) + here * np.uint32(0x85EBCA77) + after * np.uint32(0xC2B2AE3D)
    buckets = (mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x27D4EB2F) >> np.uint32(19)
    letters = np.flatnonzero(here != 32)
    return buckets[letters].astype(np.int64), np.searchsorted(bounds, letters, "right") - 1


def train(labelled: DataFrame, per_language: int = 2000) -> LanguageModel:
    """Fit on ``text, lang`` rows: about ``per_language`` texts of each language, picked by hash."""
    rows = labelled.select(F.lower("lang").alias("lang"), F.col("text").cast("string").alias("text")).where("lang is not null and text is not null")
    sizes = rows.groupBy("lang").agg((F.lit(float(per_language)) / F.count("*")).alias("share"))
    chosen = F.pmod(F.xxhash64(F.lit("train"), "text"), F.lit(1 << 20)) < F.col("share") * (1 << 20)
    picked = rows.join(F.broadcast(sizes), "lang").where(chosen).select("lang", "text")

    def count(batches):
        for batch in batches:
            names, done = batch.column(0).to_pylist(), 0
            sums: dict[str, np.ndarray] = {}
            for data, bounds in text_chunks(batch.column(1)):
                buckets, text = _trigrams(data, bounds)
                for k in np.unique(text).tolist():
                    own = np.bincount(buckets[text == k], minlength=BUCKETS)
                    sums[names[done + k]] = sums.get(names[done + k], 0) + own
                done += len(bounds) - 1
            for name, own in sums.items():
                used = np.flatnonzero(own)
                yield pa.record_batch({"lang": pa.array([name] * len(used)), "bucket": pa.array(used), "n": pa.array(own[used])})

    counts = picked.mapInArrow(count, "lang string, bucket bigint, n bigint").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).collect()
    languages = sorted({r["lang"] for r in counts})
    table = np.full((BUCKETS, len(languages) + 1), 0.1)
    for r in counts:
        table[r["bucket"], languages.index(r["lang"])] += r["n"]
    return LanguageModel(languages, np.log(table / table.sum(axis=0)).astype(np.float32))


def url_suffix(url: Column) -> Column:
    """The last label of a url's host."""
    return F.lower(F.regexp_extract(url, r"(?s)^[^:]*://[^/?#:]*?([A-Za-z]+)(?:[:/?#]|$)", 1))


def _domain(host: Column) -> Column:
    return F.substring_index(host, ".", -2)


def identify(
    rows: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text", declared: str | None = None, host: str | None = None,
    suffix: str | None = None, trust: float = 0.9, smoothing: float = 10.0,
) -> DataFrame:
    """``key, text_hash, language, confidence, kept`` for every row.

    ``declared``, ``host`` and ``suffix`` name optional columns of evidence. ``trust`` is how
    often a declaration or suffix is right; ``smoothing`` is how many texts the wider
    prior counts for.
    """
    languages = model.languages
    if not languages:
        return rows.select(F.col(key), F.xxhash64(text).alias("text_hash"), F.lit(UNKNOWN).alias("language"), F.lit(0.0).alias("confidence"), F.lit(False).alias("kept"))
    given = [F.lower(F.col(c).cast("string")) if c else F.lit(None).cast("string") for c in (declared, host, suffix)]
    # A declaration is a language of the model, or begins with one, as en-US does.
    declaration = F.when(given[0].isin(languages), given[0]).otherwise(F.substring_index(F.translate(given[0], "_", "-"), "-", 1))
    slim = rows.select(
        F.col(key).alias("key"), F.xxhash64(text).alias("text_hash"), declaration.alias("declared"),
        F.coalesce(given[1], F.lit("")).alias("host"), given[2].alias("suffix"), F.col(text).cast("string").alias("text"),
    )
    width = len(languages) + 1

    def score(batches):
        for batch in batches:
            found = []
            for data, bounds in text_chunks(batch.column(5)):
                buckets, owner = _trigrams(data, bounds)
                sums = np.zeros((len(bounds) - 1, width))
                if len(owner):
                    first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
                    # Trigrams overlap, so each counts for a third.
                    sums[owner[first]] = np.add.reduceat(model.table[buckets], first, axis=0, dtype=np.float64) / 3
                found.append(sums)
            sums = np.concatenate(found) if found else np.zeros((0, width))
            yield batch.set_column(5, "scores", pa.FixedSizeListArray.from_arrays(sums.ravel(), width).cast(pa.list_(pa.float64())))

    shape = f"key {slim.schema['key'].dataType.simpleString()}, text_hash bigint, declared string, host string, suffix string, scores array<double>"
    scored = staged(slim.mapInArrow(score, shape), "language-scores")

    # Each text votes for its likeliest language.
    best = F.array_position(F.slice("scores", 1, width - 1), F.array_max(F.slice("scores", 1, width - 1)))
    votes = scored.where(F.element_at("scores", 1) < 0).select("host", best.cast("int").alias("best"))
    by_host = votes.groupBy("host", "best").agg(F.count("*").cast("double").alias("n"))
    by_domain = by_host.groupBy(_domain(F.col("host")).alias("domain"), "best").agg(F.sum("n").alias("n"))
    overall = {r["best"]: r["n"] for r in by_domain.groupBy("best").agg(F.sum("n").alias("n")).collect()}
    total = sum(overall.values())
    wide = F.array(*[F.lit((overall.get(k + 1, 0.0) + 1) / (total + width - 1)) for k in range(width - 1)])

    def counted(votes: DataFrame, key: str) -> DataFrame:
        return votes.groupBy(key).agg(F.map_from_entries(F.collect_list(F.struct("best", "n"))).alias("counts"), F.sum("n").alias("total"))

    def smoothed(prior: Column) -> Column:
        own = lambda k: F.coalesce(F.try_element_at("counts", k + 1), F.lit(0.0))
        return F.transform(prior, lambda p, k: (own(k) + smoothing * p) / (F.col("total") + smoothing))

    domains = counted(by_domain, "domain").select("domain", smoothed(wide).alias("wider"))
    priors = counted(by_host, "host").withColumn("domain", _domain(F.col("host"))).join(domains, "domain").select("host", smoothed(F.col("wider")).alias("prior"))

    def agreement(evidence: Column, language: Column) -> Column:
        known = evidence.isin(languages)
        other = (1 - trust) / max(len(languages) - 1, 1)
        return F.when(known & (evidence == language), math.log(trust)).when(known, math.log(other)).otherwise(0.0)

    by_suffix = F.coalesce(*[F.when(F.col("suffix") == s, x) for s, x in SUFFIX_LANGUAGES.items()])
    joined = scored.join(priors, "host", "left").withColumn("prior", F.coalesce("prior", wide))
    fused = F.transform(F.array(*map(F.lit, languages)), lambda x, k: F.struct(
        (F.col("scores")[k] + F.log(F.col("prior")[k]) + agreement(F.col("declared"), x) + agreement(by_suffix, x)).alias("score"), x.alias("language"),
    ))
    noise = F.struct((F.col("scores")[width - 1] + math.log(1e-3)).alias("score"), F.lit(UNKNOWN).alias("language"))
    judged = joined.withColumn("all", F.concat(fused, F.array(noise))).withColumn("top", F.array_max("all"))
    language = F.when(F.element_at("scores", 1) < 0, F.col("top.language")).otherwise(UNKNOWN)
    weight = F.aggregate("all", F.lit(0.0), lambda total, x: total + F.exp(x["score"] - F.col("top.score")))
    return judged.select(
        F.col("key").alias(key), "text_hash", language.alias("language"), F.when(language == UNKNOWN, 0.0).otherwise(1 / weight).alias("confidence"),
        (language != UNKNOWN).alias("kept"),
    )
