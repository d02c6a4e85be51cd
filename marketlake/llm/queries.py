"""The corpus operators over whole tables, each with its production settings.

Every function takes a session and the folder of tables and returns one digest row per
record or match. ``TOKENIZER_DIR`` names the folder of tokenizer files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm import bpe, decontaminate, language, ngram_join, pii, sharding, substrings, token_files, topk, toxicity, url_rules
from marketlake.session import new_workspace

TOKENIZER_FILE = "word_bpe_49k.json"
URL_RULES = [
    ("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"), ("net", "/fr/", "block"),
]
"""Host, path and verdict."""


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def tokenizer_definition() -> str:
    return bpe.read_definition(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five vectors nearest to each fiftieth one, for recall tests of vector indexes."""
    rows = _table(spark, sf_dir, "embeddings").select("vec_id", topk.quantized(F.col("embedding")).alias("vector"))
    return topk.top_k(rows, rows.where("vec_id % 50 = 0"), k=5)


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, so that they can be kept out of training."""
    return decontaminate.find_leaks(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count and digests of each text's ids and of the text decoded from them."""
    return bpe.summarize(bpe.encode_documents(_table(spark, sf_dir, "documents"), tokenizer_definition()))


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The crawl rule that decides on each page's url."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(_table(spark, sf_dir, "pages"), rules)


def token_file_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as token-id files, read them back and list each document's place and checksum."""
    path = new_workspace(spark, "token-files")
    token_files.write_token_files(_table(spark, sf_dir, "documents"), path, tokenizer_definition(), end_id=2)
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Eight stable shards by document id, and where each document goes once there are nine."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = _table(spark, sf_dir, "documents").select("doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"))
    placed = sharding.assign_shards(docs, "doc_id", [1.0] * 8, order=["text_crc32", "size"])
    grown = sharding.rendezvous_shard(F.col("doc_id"), [1.0] * 9).alias("grown_shard")
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", grown)


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents whose sets of four-word shingles are at least 85 % alike."""
    return ngram_join.link_documents(_table(spark, sf_dir, "documents"), words=4, threshold=0.85)


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document once strings of 100 bytes that occur earlier are removed."""
    left = substrings.remove_repeats(_table(spark, sf_dir, "documents"), length=100)
    return left.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).cast("bigint").alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of each document from its text, its declared language and its source; noise is not kept."""
    docs = _table(spark, sf_dir, "documents")
    found = language.identify(docs, language.train(docs), declared="lang", host="source")
    return found.drop("text_hash")


def page_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of each web page from its text, the markup's ``lang``, the address suffix and the host."""
    url, html = F.col("url"), F.coalesce("html", F.lit(""))
    text = F.regexp_replace(html, r"(?s)<(script|style)\b.*?</\1>|<!--.*?-->|<[^>]*>|&\w+;", " ")
    declared = F.regexp_extract(html, r"(?i)<html[^>]*\blang=[\"']?([a-z]{2})", 1)
    pages = _table(spark, sf_dir, "pages").select("page_id", text.alias("text"), declared.alias("declared"), url_rules.url_host(url).alias("host"), language.url_suffix(url).alias("suffix"))
    model = language.train(_table(spark, sf_dir, "documents"))
    return language.identify(pages, model, "page_id", declared="declared", host="host", suffix="suffix").drop("text_hash")


def private_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts, places and a digest of the personal data in each document; ``base`` leaves credentials out."""
    found = pii.find_private_data(_table(spark, sf_dir, "documents"))
    joined = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.stop)), ',')"
    base = joined.format("filter(spans, s -> s.kind <> 'secret')")
    counts = [F.expr(f"cast(size(filter(spans, s -> s.kind = '{k}')) as bigint)").alias(f"n_{k}") for k in pii.KINDS]
    return found.select("doc_id", *counts[:4], F.sha2(F.expr(base), 256).alias("base_sha256"), F.expr(joined.format("spans")).alias("spans"), counts[4])


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely each document is toxic. A fifth of the labels is held out, so that the scores can be tested."""
    docs, labels = _table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    found = toxicity.score(docs, toxicity.train(docs, labels.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
