from __future__ import annotations

import random
import time

import numpy as np
import pytest

from marketlake.llm import language, pii
from tests.llm.rows import documents, odd_texts

# Sentences made up for the test.
SAMPLES = {
    "en": "the house on the hill was sold last week and nobody knows who bought it or what they want with the old garden",
    "de": "das haus auf dem hügel wurde letzte woche verkauft und niemand weiß wer es gekauft hat oder was mit dem garten wird",
    "fr": "la maison sur la colline a été vendue la semaine dernière et personne ne sait qui la achetée ni pourquoi le jardin",
    "es": "la casa de la colina se vendió la semana pasada y nadie sabe quién la compró ni qué quiere hacer con el jardín viejo",
}


def _texts(rng, lang, count, length=12):
    return [" ".join(rng.choices(SAMPLES[lang].split(), k=length)) for _ in range(count)]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(7)
    return language.train(spark.createDataFrame([(x, t) for x in SAMPLES for t in _texts(rng, x, 60)], "lang string, text string"))


def test_unseen_texts_get_their_language(spark, model):
    rng = random.Random(8)
    rows = [(k, t, x) for x in SAMPLES for k, t in enumerate(_texts(rng, x, 50))]
    found = language.identify(spark.createDataFrame(rows, "doc_id long, text string, language string"), model).collect()
    right = sum(any(r["doc_id"] == k and r["language"] == x for k, _, x in rows) for r in found)
    assert len(found) == len(rows) and right > 0.97 * len(rows) and all(r["kept"] for r in found)


def test_odd_texts_and_noise(spark, model):
    texts = [*odd_texts(), "%%% ### 123", "zqxj wvkq jjxz qzwx vkjq xxqz wqzj kkvx zzqj " * 5]
    found = {r["doc_id"]: r for r in language.identify(documents(spark, texts, extra="host"), model, host="source", declared="lang").collect()}
    assert [found[k]["language"] for k in (0, 1, 2, len(texts) - 2, len(texts) - 1)] == ["und"] * 5
    assert found[4]["kept"] and not found[0]["kept"] and len(found) == len(texts)
    assert language.identify(documents(spark, ["x"]).where("false"), model).count() == 0


def test_declared_language_and_host_decide_on_a_shared_word(spark, model):
    rows = [(k, SAMPLES["es"], None, "es.example.com") for k in range(30)] + [(100, "la", None, "www.es.example.com"), (101, "la", "fr", "other.example"), (102, "la", "xx", None)]
    found = {r["doc_id"]: r["language"] for r in language.identify(spark.createDataFrame(rows, "doc_id long, text string, lang string, host string"), model, host="host", declared="lang").collect()}
    assert found[100] == "es" and found[101] == "fr" and found[102] in SAMPLES


def test_every_labelled_language_is_learned(spark):
    rng = random.Random(9)
    names = [a + b for a in "abcdefghijklmno" for b in "abcdefghijklmno"]
    words = {x: ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(12)] for x in names}  # made up for the test
    rows = [(k, x, " ".join(words[x])) for k, x in enumerate(names)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    found = {r["doc_id"]: r["language"] for r in language.identify(docs, language.train(docs)).collect()}
    assert found == {k: x for k, x, _ in rows}


def test_declared_labels_of_any_length_count(spark):
    rows = [(k, x, t) for x, t in (("deu", SAMPLES["de"]), ("zh-cn", SAMPLES["fr"]), ("en", SAMPLES["en"])) for k in range(20)]
    model = language.train(spark.createDataFrame(rows, "doc_id long, lang string, text string"))
    asked = spark.createDataFrame([(1, "x", "deu"), (2, "x", "zh-CN"), (3, "x", "en_GB")], "doc_id long, text string, lang string")
    assert {r["doc_id"]: r["language"] for r in language.identify(asked, model, declared="lang").collect()} == {1: "deu", 2: "zh-cn", 3: "en"}


def test_no_labels_no_languages(spark):
    empty = language.train(spark.createDataFrame([(None, "x")], "lang string, text string"))
    assert [r["kept"] for r in language.identify(documents(spark, ["some text"]), empty).collect()] == [False]


def test_fixed_forms():
    # Addresses and numbers made up for the test.
    text = "a.b@mail.example.com@x.y 1.2.3.4 1.2.3.256 01.002.3.4.5, 4111 1111-1111 1111, 4111111111111112, +1 (555) 010-9999 or +1 2 @a.b"
    assert [(k, text[a:b]) for k, a, b in pii.find_patterns(text)] == [
        ("email", "a.b@mail.example.com"), ("ip", "1.2.3.4"), ("ip", "01.002.3.4"), ("card", "4111 1111-1111 1111"), ("phone", "+1 (555) 010-9999"),
    ]


def test_tagger_finds_unseen_credentials():
    examples = pii.labelled_examples(600, seed=99)
    found = pii.find_credentials([t for t, _ in examples], pii.default_tagger())
    right = sum([(a, b) for _, a, b in own] == spans for own, (_, spans) in zip(found, examples, strict=True))
    assert right >= 0.97 * len(examples)


def test_every_credential_in_text_without_blanks_is_found():
    # Credentials made up for the test.
    one, two, parts = "9f8e7d6c5b4a39281706f5e4d3c2b1a0", "Zk3vQ8mLx2Pw7RtYb5NcJ4Hd", "eyJh4bGciOiJ9.Q1w2E3r4T5y6U7i8.z9X8c7V6b5N4m3"
    texts = {
        f'{{"token":"{one}","api_key":"{two}"}}': [one, two],
        f"https://www.example.com/a?token={one}&lang=en&api_key={two}": [one, two],
        f"token='{two}';secret='{one}';": [two, one],
        f'{{"access_token":"{parts}","id":"12"}}': [parts],
    }
    found = pii.find_credentials(list(texts), pii.default_tagger())
    assert [[t[a:b] for _, a, b in own] for t, own in zip(texts, found, strict=True)] == list(texts.values())


def test_short_and_letter_only_credentials_are_found_anywhere():
    # Credentials made up for the test.
    long = "a1" + "bQwErTyUiOpAsDfGhJkL" * 4
    values = ["sunflower", "kX9mQ2", "QwErTyUiOpAsDfGhJkLzXcVbNm", long]
    texts = [f'{"some words of prose " * n}password = "{v}" and {"more of them " * n}' for v in values for n in (0, 3, 40)]
    found = pii.find_credentials(texts, pii.default_tagger())
    assert [[t[a:b] for _, a, b in own] for t, own in zip(texts, found, strict=True)] == [[v] for v in values for _ in range(3)]


def test_a_long_path_keeps_its_words():
    # A path of ordinary words with some made-up hexadecimal names in it.
    rng = random.Random(3)
    parts = [rng.choice(["reports", "images", "season", "archive", "summer", "garden"]) for _ in range(8000)]
    for k in range(0, len(parts), 200):
        parts[k] = "".join(rng.choices("0123456789abcdef", k=32))
    text = "/".join(parts)
    started = time.perf_counter()
    (found,) = pii.find_credentials([text], pii.default_tagger())
    assert time.perf_counter() - started < 10
    assert sum(b - a for _, a, b in found) < 0.1 * len(text)


def test_decoding_equals_searching_the_whole_text():
    rng, tagger = np.random.default_rng(4), pii.default_tagger()
    for length in (1, 2, 50, 400):
        for shift in (0, 3, 8):
            scores = rng.normal(0, 4, (length, 3)) + [shift, 0, 0]
            assert tagger.decode(scores).tolist() == tagger._search(scores, tagger.weights["transitions"].astype(float))


def test_spans_cross_window_edges_and_redaction_keeps_the_rest(spark):
    secret = "0a1b2c3d4e5f60718293a4b5c6d7e8f901234567"  # made up
    texts = [*odd_texts(), *(f"{'word ' * k}token = \"{secret}\" then mail me.{k}@example.com {'12 ' * k}" for k in range(30))]
    docs = documents(spark, texts, extra="spans")
    spans = {r["doc_id"]: r["spans"] for r in pii.find_private_data(docs).collect()}
    clean = {r["doc_id"]: r for r in pii.redact(docs).collect()}
    for k, text in enumerate(texts[: len(odd_texts())]):
        assert not spans[k] and clean[k]["text"] == text and clean[k]["spans"] == "other"
    for k in range(30):
        own = len(odd_texts()) + k
        assert [(s["kind"], texts[own][s["start"] : s["stop"]]) for s in spans[own]] == [("email", f"me.{k}@example.com"), ("secret", secret)]
        assert clean[own]["text"] == f"{'word ' * k}token = \"<secret>\" then mail <email> {'12 ' * k}"
