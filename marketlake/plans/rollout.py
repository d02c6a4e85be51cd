"""Carry changed campaign attributes from the dimension into silver and the marts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.contracts import FEEDS, FeedContract
from marketlake.operators.dimension import upsert_dimension
from marketlake.operators.enrich import MAX_BROADCAST_ROWS, UNATTRIBUTED, UNKNOWN_CHANNEL, campaign_lookup
from marketlake.plans import jobs, layers
from marketlake.session import new_workspace
from marketlake.sinks import tables

ROLLOUT_SCHEMA = "source string, business_date date, relabelled long"


def changed_labels(before: DataFrame, after: DataFrame) -> DataFrame:
    """``_cid, _name, _type`` of the campaigns whose facts are labelled otherwise by ``after`` than by ``before``.

    Facts of an unknown campaign carry the defaults, so a new campaign counts
    as changed unless it has just these.
    """
    name, kind = F.coalesce("_cname", F.lit(UNATTRIBUTED)), F.coalesce("_ctype", F.lit(UNKNOWN_CHANNEL))
    new = campaign_lookup(after).select("_cid", name.alias("_name"), kind.alias("_type"))
    old = campaign_lookup(before).select("_cid", name.alias("_old_name"), kind.alias("_old_type"))
    same = (F.coalesce("_old_name", F.lit(UNATTRIBUTED)) == F.col("_name")) & (F.coalesce("_old_type", F.lit(UNKNOWN_CHANNEL)) == F.col("_type"))
    return new.join(old, "_cid", "left").where(~same).select("_cid", "_name", "_type")


def _relabel(spark: SparkSession, wh: jobs.Warehouse, contract: FeedContract, changed: DataFrame, small: bool) -> list[tuple[str, dt.date, int]]:
    """Give a feed's silver rows their new labels; only landing days that hold such rows are rewritten.

    A ``small`` table of changes is sent to the rows, which then stay gathered by landing day.
    """
    jobs.settle_silver(spark, wh, contract.name)
    silver = jobs.read_silver(spark, wh, contract.name)
    moved = (F.col("campaign_name") != F.col("_name")) | (F.col("channel_type") != F.col("_type"))
    same_campaign = F.col(contract.campaign_key) == F.col("_cid")
    # Two calendar dates bound the number of groups.
    found = silver.join(changed, same_campaign).where(moved).groupBy("_ingest_date", layers.business_date(contract).alias("date")).count().collect()
    if not found:
        return []
    labels = {"campaign_name": F.coalesce("_name", "campaign_name"), "channel_type": F.coalesce("_type", "channel_type")}
    renamed = silver.join(changed, same_campaign, "left").withColumns(labels).select(silver.columns)
    tables.replace_partitions(renamed, wh.silver(contract.name), "_ingest_date", {r["_ingest_date"] for r in found},
                              log=wh.write_log, table=f"silver.{contract.name}", gathered=small)
    dates: dict[dt.date, int] = {}
    for r in found:
        dates[r["date"]] = dates.get(r["date"], 0) + r["count"]
    return [(contract.name, d, n) for d, n in sorted(dates.items())]


def roll_out_changes(spark: SparkSession, wh: jobs.Warehouse, changes: DataFrame) -> DataFrame:
    """Apply type 1 changes to the stored dimension and bring silver and the marts into line with it.

    Returns, per feed and business date, how many silver rows got another
    campaign name or channel type; the marts of these dates are rebuilt.  The
    dimension is overwritten last: if the run breaks off, the next one finds
    the same campaigns changed and completes the work.  Once it has, a further
    run finds nothing to do.
    """
    before = jobs.read_campaigns(spark, wh)
    stored = new_workspace(spark, "changed-labels")
    changed_labels(before, upsert_dimension(before, changes)).write.parquet(stored)
    changed = spark.read.schema("_cid string, _name string, _type string").parquet(stored)
    rows = []
    if count := changed.count():
        small = count <= MAX_BROADCAST_ROWS
        labels = F.broadcast(changed) if small else changed
        rows = [r for part in jobs.in_parallel(lambda c: _relabel(spark, wh, c, labels, small), FEEDS.values()) for r in part]
    if rows:
        jobs.refresh_marts(spark, wh, {d for _, d, _ in rows})
    jobs.update_campaigns(spark, wh, changes)
    jobs.audit(spark, wh, "silver", "roll out campaign changes", "succeeded", sum(n for _, _, n in rows))
    return spark.createDataFrame(rows, ROLLOUT_SCHEMA)
