"""Documents made up for the tests: words of few syllables, copies, odd rows."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
_SYLLABLES = ["an", "the", "or", "ion", "st", "ré", "ß", "qu", "lo", "mi", "ta", "er"]


def words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def odd_texts() -> list[str | None]:
    """Null, empty, blank, one word, control characters, special token strings, capitals, a long text."""
    return [
        None, "", " \n\t ", "one", "Two words", "a\x1cb \x85c\xa0d", "x<|endoftext|>y <|STARTOFTEXT|> z's 12.5", "ÀÉ Σας ΣΑΣ ́e",
        "Dogs' it's, İstanbul. 12.5!! x² «quoted»... ½-½ e\u0301, A<|x ...'s _a_ THE###",
        "日本語 テキスト 🎉🎉", "same line\nsame line\nsame line " * 40, " ".join(words(random.Random(5), 4000)),
    ]


def documents(spark, texts, extra: str | None = None):
    """Rows of ``texts`` with ids from 0; ``extra`` adds a column of that name."""
    rows = [(k, t, "en", "src0", None if t is None else len(t)) for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, SCHEMA)
    return docs.selectExpr("*", f"'other' as `{extra}`") if extra else docs
