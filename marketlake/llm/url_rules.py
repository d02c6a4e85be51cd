"""Allow and block rules for URLs, matched by a sort-merge range join.

A rule names a host and the beginning of a path; it holds for the host and all its
subdomains. Reversed host labels (``com.example.``) put a host and its subdomains next to
each other, so a rule covers one interval of the sorted keys. Urls and rules are sorted
together; a sweep keeps the rules whose interval is open on a stack. Intervals of hosts
are nested or apart, so the stack never holds more rules than one url's host suffixes
have. The longest matching rule decides (host and path characters; the longer host on a
tie); a url without one gets the default verdict.

A null url, or one without ``://``, has an empty host and path and matches no rule.
Repeated urls and ids are judged row by row; repeated rules with different verdicts
block. Rows keep no other columns than those returned.
"""

from __future__ import annotations

import bisect
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BOUNDS_SAMPLE = 64
_LAST = "\U0010ffff"


def url_host(url: Column) -> Column:
    """What stands between ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), upper, lower), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: Column) -> Column:
    """``www.example.com`` as ``com.example.www.``; an empty host stays empty."""
    return F.when(host == "", "").otherwise(F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit(".")))


def _sweep(default: str):
    """Judge sorted rows: rules come before the urls that they cover."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, stack = None, []
        for batch in batches:
            out = []
            for r in batch.to_pylist():
                if r["part"] != part:
                    part, stack = r["part"], []
                while stack and not r["key"].startswith(stack[-1]["key"]):
                    stack.pop()
                if r["verdict"] is not None:
                    stack.append(r)
                    continue
                fits = [x for x in stack if r["host"] and r["path"].startswith(x["path"])]
                best = max(fits, key=lambda x: (len(x["host"]) + len(x["path"]), len(x["host"]), x["verdict"]), default=None)
                out.append((r["page_id"], r["host"], r["path"], best and best["host"] + best["path"], best["verdict"] if best else default))
            if out:
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out, strict=True), [pa.int64()] + [pa.string()] * 4, strict=True)],
                                      ["page_id", "host", "path", "rule", "verdict"])

    return run


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of ``pages``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (``allow`` or ``block``). The sorted keys
    are cut into parts; a rule goes to each part that its interval touches, at most the
    parts its host spans. Path and a hash of the id are part of the order, so one busy
    host is spread over many parts.
    """
    spark = pages.sparkSession
    url = F.col(url_col)
    urls = pages.select(F.col(id_col).cast("bigint").alias("page_id"), url_host(url).alias("host"), url_path(url).alias("path"))
    urls = urls.withColumn("key", host_key(F.col("host")))
    urls = urls.withColumn("place", F.concat_ws("\x00", "key", "path", F.hex(F.xxhash64("page_id"))))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    total = max(urls.count(), 1)
    # A few places for each part set where parts begin. They only balance the work.
    share = min(1.0, BOUNDS_SAMPLE * parts / total)
    picked = urls.where(F.pmod(F.xxhash64(F.lit("bounds"), "page_id"), F.lit(1_000_000)) < int(share * 1_000_000) + 1).select("place")
    places = sorted(r[0] for r in picked.limit(4 * BOUNDS_SAMPLE * parts).collect())
    bounds = sorted({places[len(places) * k // parts] for k in range(1, parts)}) if places else []

    def urls_to_parts(batches):
        for batch in batches:
            yield batch.append_column("part", pa.array([bisect.bisect_right(bounds, p) for p in batch["place"].to_pylist()], pa.int32()))

    def rules_to_parts(batches):
        for batch in batches:
            rows = [
                r | {"part": n, "place": ""} for r in batch.to_pylist()
                for n in range(bisect.bisect_right(bounds, r["key"]), bisect.bisect_right(bounds, r["key"] + _LAST) + 1)
            ]
            yield pa.RecordBatch.from_pylist(rows, pa.schema([(c, pa.string()) for c in ("host", "path", "key", "verdict", "place")] + [("part", pa.int32())]))

    spread = urls.mapInArrow(urls_to_parts, "page_id bigint, host string, path string, key string, place string, part int")
    rules = rules.select(F.lower("host").alias("host"), F.coalesce("path", F.lit("")).alias("path"), "verdict").where("host <> '' and verdict is not null").distinct()
    rules = rules.withColumn("key", host_key(F.col("host"))).select("host", "path", "key", "verdict")
    rules = rules.mapInArrow(rules_to_parts, "host string, path string, key string, verdict string, place string, part int")
    both = spread.withColumn("verdict", F.lit(None).cast("string")).unionByName(rules, allowMissingColumns=True)
    merged = both.repartition(parts, "part").sortWithinPartitions("part", "key", F.col("verdict").isNull(), "place")
    return merged.mapInArrow(_sweep(default), "page_id bigint, host string, path string, rule string, verdict string")
