from __future__ import annotations

import uuid

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from marketlake.llm import bpe, token_files
from marketlake.session import new_workspace
from tests.llm.rows import documents, odd_texts


def test_ids_and_decoded_text_equal_the_tokenizer(spark, definition):
    texts = [*odd_texts(), *odd_texts()]
    tokenizer = bpe.load_tokenizer(definition)
    got = {r["doc_id"]: r for r in bpe.encode_documents(documents(spark, texts, extra="word"), definition).collect()}
    assert len(got) == len(texts)
    for k, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(got[k]["ids"], "<u4").tolist() == ids
        assert got[k]["decoded"] == tokenizer.decode(ids, skip_special_tokens=False)


def test_words_are_cut_only_where_the_tokenizer_cuts(definition):
    # Words made up for the test: letters whose lower case ends in a mark, before punctuation.
    tokenizer, known = bpe.load_tokenizer(definition), bpe.KnownWords(bpe.UnitEncoder(definition), most=8)
    words = ["GELDİ!", "İ.", "İİ...", "Geldi!", "e\u0301!", "ŉ?", "ß!!", "ǰ,", "x²)", "DİKKAT!?", "ΣΑΣ.", "it's!", "!!", "A.B."]
    for word in words * 3:
        ids = np.frombuffer(known.ids.get(word) or known.add(word), "<u4").tolist()
        assert ids == tokenizer.encode(word, add_special_tokens=False).ids, word
    assert len(known.ids) <= 8


def test_a_unit_is_encoded_once_for_all_words_that_hold_it(definition):
    encoder, seen = bpe.UnitEncoder(definition), []
    known = bpe.KnownWords(lambda unit: seen.append(unit) or encoder(unit))
    for word in ("River,", "river", "RIVER!", "river,"):
        known.add(word)
    assert seen == ["river", ",", "!"]


def test_ids_decode_through_the_vocabulary(spark, definition):
    tokenizer = bpe.load_tokenizer(definition)
    ids = [tokenizer.encode(t or "", add_special_tokens=False).ids for t in odd_texts()]
    rows = spark.createDataFrame(list(enumerate(ids)), "doc_id long, ids array<int>")
    got = dict(map(tuple, bpe.decode_ids(rows, bpe.piece_table(spark, definition), "doc_id").collect()))
    assert got == {k: tokenizer.decode(own, skip_special_tokens=False) for k, own in enumerate(ids) if own}


def test_empty_table_has_no_ids(spark, definition):
    assert bpe.encode_documents(documents(spark, ["x"]).where("false"), definition).count() == 0


def test_token_files_hold_every_document_in_order(spark, definition):
    texts = odd_texts() * 3
    docs = documents(spark, texts).selectExpr("1000 - doc_id as doc_id", "text", "lang as ids")
    path = new_workspace(spark, f"test-{uuid.uuid4().hex}")
    token_files.write_token_files(docs, path, definition, end_id=2)
    rows = sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r["doc_id"])
    tokenizer, start = bpe.load_tokenizer(definition), 0
    for row, text in zip(rows, reversed(texts), strict=True):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert (row["start"], row["n_tokens"]) == (start, len(ids))
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids
        start += len(ids)


@given(st.lists(st.integers(0, 5000), min_size=1, max_size=300))
def test_boundaries_come_back_one_by_one_and_all_at_once(steps):
    ends = np.cumsum(steps)
    read = token_files.Boundaries(len(ends), **token_files.elias_fano(ends))
    assert read.all().tolist() == ends.tolist()
    assert [read.select(k) for k in range(len(ends))] == ends.tolist()
    assert [read.span(k) for k in range(len(ends))] == list(zip([0, *ends.tolist()], ends.tolist()))
    with pytest.raises(IndexError):
        read.select(len(ends))
