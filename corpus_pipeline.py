"""Turn raw documents into training tokens.

Each stage takes what the one before kept, as Parquet, and returns rows with the columns
of ``documents``; the last returns token ids. ``run`` applies them in order.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm import bpe, decontaminate, language, ngram_join, pii
from marketlake.llm.queries import tokenizer_definition
from marketlake.llm.staging import staged


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without text in any language of the corpus."""
    found = language.identify(docs, language.train(docs), declared="lang", host="source")
    lost = found.where("not kept").select(F.col("doc_id").alias("lost_id"), F.col("text_hash").alias("lost_hash")).distinct()
    same = docs["doc_id"].eqNullSafe(lost["lost_id"]) & (F.xxhash64(docs["text"]) == lost["lost_hash"])
    return docs.join(lost, same, "left_anti")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the least id of each group whose five-word shingles are 80 % alike."""
    groups = ngram_join.link_documents(docs)
    copies = groups.where("component_id <> doc_id").select("doc_id").distinct()
    kept = docs.join(copies, "doc_id", "left_anti").select(docs.columns)
    if docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").isEmpty():
        return kept
    # Rows that share an id are one record; its first text by hash stays.
    first = F.expr("if(doc_id is null, 1, row_number() over (partition by doc_id, if(doc_id is null, xxhash64(text), 0) order by xxhash64(text)))")
    return kept.withColumn("__copy", first).where("__copy = 1").drop("__copy")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontaminate.without_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def redact_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data and credentials by their kind; ``n_chars`` follows the new text."""
    return pii.redact(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document and the text that they decode to."""
    found = bpe.encode_documents(docs, tokenizer_definition())
    return found.select("doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), "ids", "decoded")


STAGES = [
    ("language", keep_known_languages),
    ("near_copies", keep_one_of_near_copies),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("private_data", redact_private_data),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder."""
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
