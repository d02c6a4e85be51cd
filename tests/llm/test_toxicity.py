from __future__ import annotations

import random

import numpy as np

from marketlake.llm import toxicity
from tests.llm.rows import documents, odd_texts, words

# Insults and word beginnings made up for the test.
INSULTS = ["blorp", "snarg", "vextik", "gromble"]


def _talk(rng: random.Random, length: int, toxic: bool) -> str:
    own = words(rng, length)
    for k in rng.sample(range(length), max(2, length // 40) if toxic else 0):
        own[k] = rng.choice(INSULTS) if length % 2 else "zzork" + "".join(words(rng, 2))
    return " ".join(own).replace(" th", ". Th")


def test_held_out_texts_are_told_apart(spark):
    rng = random.Random(4)
    toxic = [rng.random() < 0.15 for _ in range(1500)]
    texts = [_talk(rng, rng.randint(8, 300), t) for t in toxic]
    docs = documents(spark, [*texts, *odd_texts()], extra="score")
    # Every 50th label is wrong.
    labels = spark.createDataFrame([(k, int(t ^ (k % 50 == 0))) for k, t in enumerate(toxic) if k % 3], "doc_id long, toxic int")
    found = {r["doc_id"]: r["score"] for r in toxicity.score(docs, toxicity.train(docs, labels)).collect()}
    assert len(found) == len(texts) + len(odd_texts()) and all(0 <= s <= 1 for s in found.values())
    unseen = [k for k in range(len(texts)) if k % 3 == 0]
    caught = [found[k] >= 0.5 for k in unseen if toxic[k]]
    wrong = [found[k] >= 0.5 for k in unseen if not toxic[k]]
    assert np.mean(caught) > 0.95 and np.mean(wrong) < 0.01
    assert all(found[len(texts) + k] < 0.5 for k in range(len(odd_texts())))


def test_label_model_weighs_voters_by_accuracy_and_dependence():
    rng = np.random.default_rng(2)
    truth = rng.random(40_000) < 0.2
    good = [np.where(rng.random(len(truth)) < 0.85, truth, ~truth) for _ in range(3)]
    # Five voters repeat one bad guess.
    guess = rng.random(len(truth)) < 0.3
    votes = np.array([*good, *[np.where(rng.random(len(truth)) < 0.97, guess, ~guess) for _ in range(5)]]).T.astype(int)
    labels = np.where(rng.random(len(truth)) < 0.1, truth, -1).astype(int)
    patterns, place, counts = np.unique(np.column_stack([votes, labels]), axis=0, return_inverse=True, return_counts=True)
    belief = toxicity.label_posteriors(patterns[:, :-1].astype(float), patterns[:, -1], counts.astype(float))[place.ravel()]
    own = labels < 0
    assert np.mean((belief > 0.5)[own] == truth[own]) > 0.9
    assert np.mean((votes.mean(axis=1) > 0.5)[own] == truth[own]) < 0.8


def test_without_labels_nothing_is_toxic(spark):
    docs = documents(spark, odd_texts())
    for rows in ([], [(4, 0)], [(4, None), (None, 1)]):
        labels = spark.createDataFrame(rows, "doc_id long, toxic int")
        assert max(r["score"] for r in toxicity.score(docs, toxicity.train(docs, labels)).collect()) < 1e-9
    assert toxicity.score(docs.where("false"), toxicity.train(docs.where("false"), labels)).count() == 0
