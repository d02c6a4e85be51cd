"""Landed feed tables.

A landed table holds a feed's records together with the landing columns
``source_file``, ``line_no`` and ``landed_at``.  A file listed twice shows up
as repeated rows with the same ``(source_file, line_no)``; those rows are
exact copies and are one record.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.contracts import FeedContract
from marketlake.operators.dedupe import split_repeated

RECORD_KEY = ["source_file", "line_no"]


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def distinct_records(landed: DataFrame) -> DataFrame:
    """One row per landed record.

    Copies share every column, so deduplicating on the record key is exact.
    Spark aggregates map-side first, so the shuffle carries at most one row
    per record and task.
    """
    return landed.dropDuplicates(RECORD_KEY)


def distinct_stored_records(landed: DataFrame) -> DataFrame:
    """:func:`distinct_records` for stored rows: only records that may have copies are shuffled."""
    once, repeated = split_repeated(landed, RECORD_KEY)
    return once.unionByName(distinct_records(repeated))


def for_landing_days(records: DataFrame, days: Iterable[date | str] | None) -> DataFrame:
    """Records whose file lies under one of the given ``dt=`` folders (all when None)."""
    if days is None:
        return records
    wanted = sorted({str(d) for d in days})
    return records.where(F.regexp_extract("source_file", r"dt=(\d{4}-\d{2}-\d{2})", 1).isin(wanted))


def feed_records(spark: SparkSession, root: str, contract: FeedContract,
                 days: Iterable[date | str] | None = None, distinct: bool = True,
                 where: Column | None = None) -> DataFrame:
    """Typed records of a JSON feed's landed table, one row per record.

    Columns are selected in contract order, so anything beyond the contract
    is dropped and Parquet reads only the columns the feed declares.  With
    ``distinct=False`` a file listed twice keeps its copies; callers that
    keep one row per key anyway (copies are identical) skip that shuffle.
    ``where`` picks records before copies are removed, so only those are
    shuffled and the condition can reach the scan.
    """
    landed = read_table(spark, root, contract.landed_table)
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in contract.landed_schema.fields]
    typed = for_landing_days(landed.select(*cols), days)
    typed = typed if where is None else typed.where(where)
    return distinct_records(typed) if distinct else typed
