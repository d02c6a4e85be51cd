from __future__ import annotations

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from marketlake.llm import substrings
from tests.llm.rows import documents, odd_texts, words


def brute_kept(texts: list[str | None], length: int) -> list[bytes]:
    """Look every string up among all that started before."""
    seen, out = set(), []
    for text in texts:
        data = (text or "").encode()
        covered = np.zeros(len(data), bool)
        for k in range(len(data) - length + 1):
            if data[k : k + length] in seen:
                covered[k : k + length] = True
            seen.add(data[k : k + length])
        out.append(bytes(b for b, gone in zip(data, covered, strict=True) if not gone))
    return out


def test_kept_bytes_equal_looking_every_string_up(spark, monkeypatch):
    monkeypatch.setattr(substrings, "SORT_BYTES", 4000)
    rng = random.Random(6)
    passages = [" ".join(words(rng, n)) for n in (12, 20, 40)]
    texts = odd_texts() * 2 + ["x" * 99, "x" * 100, "x" * 101, "ab" * 300, "x" * 99 + "é" * 50]
    texts += [" ".join(words(rng, 20) + [rng.choice(passages)] + words(rng, 9) + [rng.choice(passages)]) for _ in range(60)]
    rng.shuffle(texts)
    got = {r["doc_id"]: r for r in substrings.remove_repeats(documents(spark, texts, extra="key")).collect()}
    want = brute_kept(texts, 100)
    assert [got[k]["kept"] for k in range(len(texts))] == want
    for k, text in enumerate(texts):
        assert got[k]["n_bytes"] == len((text or "").encode())
        assert sum(s["stop"] - s["start"] for s in got[k]["removed"]) == got[k]["n_bytes"] - len(want[k])
        assert all(a["stop"] < b["start"] for a, b in zip(got[k]["removed"], got[k]["removed"][1:], strict=False))


def test_empty_table(spark):
    assert substrings.remove_repeats(documents(spark, ["x"]).where("false")).count() == 0


@settings(max_examples=60, deadline=None)
@given(st.text("ab", min_size=12, max_size=200), st.integers(1, 12))
def test_suffixes_are_sorted_by_their_first_bytes(text, length):
    data = np.frombuffer(text.encode(), np.uint8)
    starts = np.arange(len(data) - length + 1)
    order = substrings.sort_suffixes(data, starts, length)
    assert order.tolist() == sorted(starts.tolist(), key=lambda k: (text[k : k + length], k))
