from __future__ import annotations

import os
import random

import pytest

from tests.llm.rows import SCHEMA, words


def test_each_stage_keeps_clean_documents(spark, tmp_path):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    import corpus_pipeline

    rng = random.Random(11)
    texts = [" ".join(words(rng, 80)) for _ in range(60)]
    item = " ".join(words(rng, 30))
    rows = [(k, t) for k, t in enumerate(texts)]
    rows += [(100, texts[3]), (101, texts[4] + " end"), (102, f"{texts[5][::-1]} {item} tail"), (103, None), (104, "123 %%"), (None, " ".join(words(rng, 50)))]
    rows += [(7, texts[7]), (105, " ".join(words(rng, 60)) + " me@example.com")]  # a repeated row, a made-up address
    docs = spark.createDataFrame([(k, t, "en", "src0", t and len(t)) for k, t in rows], SCHEMA)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    done = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        done = stage(spark, done, str(tmp_path))
        assert done.columns == docs.columns
    kept = sorted((r["doc_id"] is not None, r["doc_id"]) for r in done.collect())
    assert kept == [(False, None), *((True, k) for k in (*range(60), 105))]
    tokens = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert len(tokens) == 62 and all(r["n_tokens"] == len(r["ids"]) // 4 > 0 for r in tokens)
    assert "<email>" in "".join(next(r["decoded"] for r in tokens if r["doc_id"] == 105).replace("</w>", "").split())
