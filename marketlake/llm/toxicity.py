"""Toxicity by weak supervision.

1. Words and word beginnings that stand in significantly more of the texts labelled toxic
   are dealt into lists. Each list is a voter: a lexicon of words, or a pattern of beginnings.
   It votes toxic if a text has more of its terms than a clean text of that length would.
2. A generative label model learns from how often the voters, over all documents, vote
   together: for both hidden classes how often each votes toxic, and how strongly the votes
   depend on each other. Dependent voters share one voice. The people who set the labels are
   one more voter, silent on most texts, and may err.
3. Its posterior labels train a linear classifier on the terms of a bounded sample. The
   classifier alone scores texts.

A term's count is divided by the root of the text's length, which also stands as two
features of its own. So a linear score compares counts with what that length leads to expect.

A null or empty text has no terms and gets the classifier's score for nothing said. Without
labels of both classes every score is next to 0. Each row is scored by itself, so equal texts get
equal scores. Repeated ids in the labels count as toxic if one row says so.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.staging import staged
from marketlake.llm.substrings import PrefixHashes
from marketlake.llm.textbytes import PUNCTUATION, mix, text_chunks

BEGINNINGS = (4, 6, 8)
"""Bytes of a word that a pattern looks at; the whole word comes first."""
LISTS = 3
"""Voters for each kind of term."""
VOTERS = LISTS * (1 + len(BEGINNINGS))
SAMPLE = 8000
"""Most texts of each class, about, that terms and the classifier are learned from."""
SIGNIFICANCE = 5.0
_BASE = 0x9FB21C651E98DF25
_FILTER_BITS = 20


def _terms(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For chunks of texts: words in each, then text, kind and hash of every term."""
    for data, bounds in text_chunks(pc.utf8_lower(pc.fill_null(texts, ""))):
        edge = np.ones(len(data) + 2, bool)
        edge[1:-1] = PUNCTUATION[data]
        inside = ~edge
        starts = inside[1:-1] & edge[:-2]
        stops = inside[1:-1] & edge[2:]
        filled = bounds[:-1][bounds[1:] > bounds[:-1]]
        starts[filled] = inside[1:-1][filled]
        last = bounds[1:][bounds[1:] > bounds[:-1]] - 1
        stops[last] = inside[1:-1][last]
        begin, length = np.flatnonzero(starts), np.flatnonzero(stops) + 1 - np.flatnonzero(starts)
        owner = np.searchsorted(bounds, begin, "right") - 1
        hashes = PrefixHashes(data, _BASE)
        found = [(owner, np.zeros(len(owner), np.int64), mix(hashes.of(begin, length) + length.astype(np.uint64)))]
        for kind, size in enumerate(BEGINNINGS, 1):
            long = np.flatnonzero(length >= size)
            found.append((owner[long], np.full(len(long), kind), mix(hashes.of(begin[long], size) + np.uint64(kind << 40))))
        yield (np.bincount(owner, minlength=len(bounds) - 1), *(np.concatenate(x) for x in zip(*found, strict=True)))


class Lookup:
    """Places of hashes in a sorted table; a small filter turns most others away."""

    def __init__(self, table: np.ndarray) -> None:
        self.table = table
        self._filter = np.zeros(1 << _FILTER_BITS, bool)
        self._filter[self._slot(table)] = True

    @staticmethod
    def _slot(hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the hashes are known, and where they stand in the table."""
        some = np.flatnonzero(self._filter[self._slot(hashes)])
        place = np.minimum(np.searchsorted(self.table, hashes[some]), max(len(self.table) - 1, 0))
        known = self.table[place] == hashes[some] if len(self.table) else np.zeros(len(some), bool)
        return some[known], place[known]


@dataclass(frozen=True)
class Classifier:
    """A weight for each term, then for the root of the number of words and for its inverse."""

    terms: Lookup
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        out = [np.zeros(0)]
        for words, text, _, hashes in _terms(texts):
            own, place = self.terms.find(hashes)
            root = np.sqrt(words + 1.0)
            total = np.bincount(text[own], self.weights[place], minlength=len(words)) / root
            out.append(total + self.weights[-2] * root + self.weights[-1] / root)
        return 1 / (1 + np.exp(-np.clip(np.concatenate(out), -30, 30)))


_COUNTS = ("toxic", "clean", "toxic_texts", "clean_texts")


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Uses of each term, and texts that have it, in both classes. Texts are toxic with some probability."""
    for batch in batches:
        done, toxic = 0, batch.column(1).to_numpy()
        for words, text, kind, hashes in _terms(batch.column(0)):
            own = toxic[done : done + len(words)]
            done += len(words)
            known, first, place = np.unique(hashes, return_index=True, return_inverse=True)
            pairs = np.unique(place * np.int64(len(words)) + text)
            term, holder = pairs // len(words), pairs % len(words)
            sums = [np.bincount(at, share[who], minlength=len(known)) for at, who in ((place, text), (term, holder)) for share in (own, 1 - own)]
            # All words and texts stand as a term of their own.
            totals = [(n * share).sum() for n in (words, np.ones(len(words))) for share in (own, 1 - own)]
            columns = {c: pa.array(np.append(x, total)) for c, x, total in zip(_COUNTS, sums, totals, strict=True)}
            yield pa.record_batch({"term": pa.array(np.append(known.view(np.int64), 0)), "kind": pa.array(np.append(kind[first], -1)), **columns})


def telling_terms(sample: DataFrame) -> tuple[dict[str, np.ndarray], float, float]:
    """Terms that stand in more toxic texts than chance allows, and the number of words of both classes.

    ``sample`` has ``text`` and ``toxic``, a probability.
    """
    counts = sample.select("text", F.col("toxic").cast("double")).mapInArrow(_count_terms, "term bigint, kind bigint, " + ", ".join(f"{c} double" for c in _COUNTS))
    counts = counts.groupBy("term", "kind").agg(*[F.sum(c).alias(c) for c in _COUNTS])
    totals = counts.where("kind = -1").selectExpr("toxic as toxic_words", "clean as clean_words", "toxic_texts / (toxic_texts + clean_texts) as share")
    expected = F.expr("(toxic_texts + clean_texts) * share")
    surprising = F.col("toxic_texts") - expected > SIGNIFICANCE * F.sqrt(expected * (1 - F.col("share")))
    chosen = counts.where("kind >= 0 and toxic_texts >= 3").join(F.broadcast(totals)).where(surprising)
    rows = chosen.select("term", "kind", "toxic", "clean", "toxic_words", "clean_words").toArrow().to_pydict()
    table = {k: np.array(v, np.int64 if k in ("term", "kind") else np.float64) for k, v in rows.items()}
    table["term"] = table["term"].view(np.uint64)
    order = np.argsort(table["term"])
    return {k: v[order] for k, v in table.items()}, *(float(table[k][0]) if len(order) else 1.0 for k in ("toxic_words", "clean_words"))


class Voters:
    """Lists of terms that each vote on a text."""

    def __init__(self, terms: dict[str, np.ndarray], toxic_words: float, clean_words: float) -> None:
        self.terms = Lookup(terms["term"])
        self.voter = terms["kind"] * LISTS + (terms["term"] % np.uint64(LISTS)).astype(np.int64)
        toxic, clean = ((np.bincount(self.voter, terms[c], minlength=VOTERS) + 0.5) / (n + 1) for c, n in (("toxic", toxic_words), ("clean", clean_words)))
        # Hits speak for the toxic class, words without a hit against it.
        self.gain, self.cost = np.log(toxic / clean), toxic - clean

    def votes(self, texts: pa.Array) -> np.ndarray:
        """One bit for each voter."""
        out = [np.zeros(0, np.int64)]
        for words, text, _, hashes in _terms(texts):
            own, place = self.terms.find(hashes)
            hits = np.bincount(text[own] * VOTERS + self.voter[place], minlength=len(words) * VOTERS).reshape(-1, VOTERS)
            out.append(((hits > 0) & (hits * self.gain > words[:, None] * self.cost)) @ (1 << np.arange(VOTERS)))
        return np.concatenate(out)


def label_posteriors(votes: np.ndarray, labels: np.ndarray, counts: np.ndarray, rounds: int = 60) -> np.ndarray:
    """Probability of the toxic class for each pattern of votes (rows of 0 and 1) that occurs ``counts`` times.

    ``labels`` is 1, 0 or -1 for none. Expectation and maximization take turns: class rates of every
    voter and their correlation within the classes, then the classes. A voter weighs the less, the
    more it goes with others for other reasons than the class.
    """
    said = labels >= 0
    belief = np.where(said, np.where(labels == 1, 0.95, 0.05), np.clip(votes.mean(axis=1), 0.05, 0.95))
    for _ in range(rounds):
        share = [counts * (1 - belief), counts * belief]
        rates = [(w @ votes + 0.5) / (w.sum() + 1) for w in share]
        covariance = sum((w[:, None] * (votes - r)).T @ (votes - r) for w, r in zip(share, rates, strict=True))
        spread = np.sqrt(np.diag(covariance)) + 1e-9
        weight = 1 / (np.abs(covariance / np.outer(spread, spread)) * ~np.eye(len(spread), dtype=bool) + np.eye(len(spread))).sum(axis=1)
        claimed = [((w * (labels == 1)).sum() + 0.5) / ((w * said).sum() + 1) for w in share]
        clean, toxic = (votes @ (weight * np.log(r)) + (1 - votes) @ (weight * np.log(1 - r)) for r in rates)
        odds = toxic - clean + np.log((share[1].sum() + 0.5) / (share[0].sum() + 0.5))
        odds += np.where(labels == 1, np.log(claimed[1] / claimed[0]), np.where(said, np.log((1 - claimed[1]) / (1 - claimed[0])), 0))
        belief = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return belief


def _fit(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, target: np.ndarray, importance: np.ndarray, width: int, rounds: int = 400) -> np.ndarray:
    """Logistic regression on a sparse matrix, by accelerated gradient steps on scaled columns."""
    scale = np.sqrt(np.bincount(columns, importance[rows] * values**2, minlength=width) / importance.sum()) + 1e-3
    values = values / scale[columns]
    product = lambda x: np.bincount(rows, values * x[columns], minlength=len(target))
    back = lambda x: np.bincount(columns, values * (importance * x)[rows], minlength=width) / importance.sum()
    # The largest curvature, by power iteration, sets the step.
    longest = np.ones(width)
    for _ in range(30):
        longest = back(product(longest / np.linalg.norm(longest)))
    step = 3 / (np.linalg.norm(longest) + 1e-9)
    weights = ahead = np.zeros(width)
    for k in range(rounds):
        slope = back(1 / (1 + np.exp(-np.clip(product(ahead), -30, 30))) - target) + 1e-4 * ahead
        after = ahead - step * slope
        ahead, weights = after + k / (k + 3) * (after - weights), after
    return weights / scale


def _sampled(rows: DataFrame, label: str, size: int) -> DataFrame:
    """About ``size`` rows of each class at most, picked by hash, with their ``importance``."""
    totals = {r[0]: r[1] for r in rows.groupBy(F.col(label) >= 0.5).count().collect()}
    share = F.when(F.col(label) >= 0.5, min(1.0, size / max(totals.get(True, 0), 1))).otherwise(min(1.0, size / max(totals.get(False, 0), 1)))
    drawn = F.pmod(F.xxhash64(F.lit("sample"), "id"), F.lit(1 << 30)) < share * (1 << 30)
    return rows.withColumn("importance", 1 / share).where(drawn)


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample: int = SAMPLE) -> Classifier:
    """Learn from all documents and from ``labels`` (``id_col, toxic``) of some of them."""
    nothing = Classifier(Lookup(np.zeros(0, np.uint64)), np.array([0.0, -1e9]))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    known = labels.where(F.col("toxic").isin(0, 1)).groupBy(F.col(id_col).alias("id")).agg(F.max("toxic").cast("double").alias("toxic"))
    # Twice ``sample`` ids at most, so they go to where the texts lie.
    first = staged(texts.join(F.broadcast(_sampled(known, "toxic", sample)), "id").select("text", "toxic"), "toxicity-labelled")
    terms, toxic_words, clean_words = telling_terms(first)
    if not len(terms["term"]):
        return nothing
    voters = docs.sparkSession.sparkContext.broadcast(Voters(terms, toxic_words, clean_words))

    def cast(batches):
        for batch in batches:
            yield pa.record_batch({"id": batch.column(0), "votes": pa.array(voters.value.votes(batch.column(1)))})

    kind = texts.schema["id"].dataType.simpleString()
    votes = staged(texts.mapInArrow(cast, f"id {kind}, votes bigint").join(known, "id", "left"), "toxicity-votes")
    # At most three rows for each pattern of votes.
    patterns = votes.groupBy("votes", F.coalesce("toxic", F.lit(-1.0)).alias("label")).count().toArrow()
    bits = patterns["votes"].to_numpy()[:, None] >> np.arange(VOTERS) & 1
    belief = label_posteriors(bits.astype(float), patterns["label"].to_numpy(), patterns["count"].to_numpy().astype(float))
    beliefs = docs.sparkSession.createDataFrame(list(zip(patterns["votes"].to_pylist(), patterns["label"].to_pylist(), belief.tolist(), strict=True)), "votes long, label double, belief double")

    judged = votes.withColumn("label", F.coalesce("toxic", F.lit(-1.0))).join(F.broadcast(beliefs), ["votes", "label"])
    chosen = _sampled(judged.select("id", "belief"), "belief", sample)
    second = staged(texts.join(F.broadcast(chosen), "id").select("text", F.col("belief").alias("toxic"), "importance"), "toxicity-posteriors")
    features = Lookup(telling_terms(second)[0]["term"])
    if not len(features.table):
        return nothing
    return Classifier(features, _train_classifier(second, features))


def _train_classifier(sample: DataFrame, features: Lookup) -> np.ndarray:
    shared = sample.sparkSession.sparkContext.broadcast(features)

    def count(batches):
        for batch in batches:
            done = 0
            for words, text, _, hashes in _terms(batch["text"]):
                own, place = shared.value.find(hashes)
                pairs, uses = np.unique(text[own] * np.int64(len(shared.value.table)) + place, return_counts=True)
                cuts = np.searchsorted(pairs, np.arange(len(words) + 1) * len(shared.value.table))
                part = batch.slice(done, len(words))
                done += len(words)
                lists = [pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(x, pa.int64())) for x in (pairs % len(shared.value.table), uses)]
                yield pa.record_batch({"toxic": part["toxic"], "importance": part["importance"], "words": pa.array(words), "terms": lists[0], "uses": lists[1]})

    rows = sample.mapInArrow(count, "toxic double, importance double, words bigint, terms array<bigint>, uses array<bigint>").toArrow().combine_chunks()
    sizes = pc.list_value_length(rows["terms"]).to_numpy()
    row, root, width = np.repeat(np.arange(len(sizes)), sizes), np.sqrt(rows["words"].to_numpy() + 1.0), len(features.table)
    term, uses = (pc.list_flatten(rows[c]).to_numpy() for c in ("terms", "uses"))
    every = np.arange(len(sizes))
    return _fit(
        np.concatenate([row, every, every]), np.concatenate([term, np.full(len(sizes), width), np.full(len(sizes), width + 1)]),
        np.concatenate([uses / root[row], root, 1 / root]), rows["toxic"].to_numpy(), rows["importance"].to_numpy(), width + 2)


def score(docs: DataFrame, classifier: Classifier, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, score`` for every row: how likely its text is toxic."""
    shared = docs.sparkSession.sparkContext.broadcast(classifier)

    def run(batches):
        for batch in batches:
            yield pa.record_batch({id_col: batch.column(0), "score": pa.array(shared.value.scores(batch.column(1)))})

    return docs.select(id_col, F.col(text_col).cast("string")).mapInArrow(run, f"{id_col} {docs.schema[id_col].dataType.simpleString()}, score double")
