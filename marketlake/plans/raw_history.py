"""Load the landing history from its raw files and account for every file."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.contracts import FEEDS, FeedContract
from marketlake.functions import landing_day
from marketlake.plans import jobs, layers
from marketlake.sinks import tables
from marketlake.sources import files

GROUP_BYTES = 1 << 40
"""Landed bytes that one step of a history load takes in; executors hold that much parsed data at a time."""


def day_groups(sizes: dict[dt.date, int], limit: int = GROUP_BYTES) -> list[list[dt.date]]:
    """Landing days in order, cut into groups of at most ``limit`` bytes; a larger day stands alone."""
    groups: list[list[dt.date]] = []
    filled = 0
    for day in sorted(sizes):
        if not groups or filled + sizes[day] > limit:
            groups.append([])
            filled = 0
        groups[-1].append(day)
        filled += sizes[day]
    return groups


def load_history(spark: SparkSession, landing_root: str, wh: jobs.Warehouse, dimension: DataFrame,
                 group_bytes: int = GROUP_BYTES, source_prefix: str = "") -> DataFrame:
    """Take every landed file of the four feeds through bronze and silver into the marts.

    Each feed's landing days are loaded in groups of bounded size, one after
    another, feeds side by side; the newest delivery of a key wins whatever
    the order.  The marts are then built for every business date in silver.
    A second run replaces each day by itself and changes nothing.  Returns
    :func:`file_accounts`.
    """
    def load(contract: FeedContract) -> None:
        for days in day_groups(files.landing_days(spark, landing_root, contract), group_bytes):
            delivery = layers.raw_delivery(spark, landing_root, contract, days, source_prefix)
            jobs.load_bronze(spark, wh, contract.name, delivery, days)
            jobs.run_silver(spark, wh, contract.name, days, dimension)

    jobs.in_parallel(load, FEEDS.values())
    jobs.refresh_marts(spark, wh, jobs.business_dates(spark, wh))
    return file_accounts(spark, landing_root, wh, source_prefix)


def file_accounts(spark: SparkSession, landing_root: str, wh: jobs.Warehouse, source_prefix: str = "") -> DataFrame:
    """Per landed file, what the stored tables hold of it.

    ``rows_in`` are the records that could be read, ``rows_clean`` of them in
    bronze and ``rows_quarantined`` set aside; ``malformed`` lines could not be
    read.  ``silver_rows`` are the records that are still the newest of their
    key.  A file without records has zeros.
    """
    frames = []
    for contract in FEEDS.values():
        landed = files.landing_files(spark, landing_root, contract, source_prefix=source_prefix)
        parts = [landed.select("source_file", F.lit("landed").alias("layer"))]
        for layer, path in (("bronze", wh.bronze(contract.name)), ("quarantine", wh.quarantine(contract.name)),
                            ("malformed", wh.malformed(contract.name))):
            if tables.exists(spark, path):
                parts.append(spark.read.schema("source_file string").parquet(path).select("source_file", F.lit(layer).alias("layer")))
        parts.append(jobs.read_silver(spark, wh, contract.name).select("source_file", F.lit("silver").alias("layer")))
        found = {layer: F.count_if(F.col("layer") == layer) for layer in ("bronze", "quarantine", "malformed", "silver")}
        frames.append(reduce(DataFrame.unionByName, parts).groupBy("source_file").agg(
            (found["bronze"] + found["quarantine"]).alias("rows_in"), found["bronze"].alias("rows_clean"),
            found["quarantine"].alias("rows_quarantined"), found["malformed"].alias("malformed"), found["silver"].alias("silver_rows"),
        ).select(F.lit(contract.name).alias("source"), "source_file", landing_day("source_file").alias("ingest_date"),
                 "rows_in", "rows_clean", "rows_quarantined", "malformed", "silver_rows"))
    return reduce(DataFrame.unionByName, frames)
