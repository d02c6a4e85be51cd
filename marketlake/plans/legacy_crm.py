"""The legacy CRM load and its hand-over to the lake.

The legacy database exposes a change feed (``cdc_flag`` I or U with
``last_updated_ts``).  Two jobs consume it:

* :func:`run_legacy_load` keeps the legacy stage history current: pull rows
  updated at or after a cutoff, normalise stage codes, set rejects aside,
  look up the campaign and apply inserts and updates.
* :func:`run_extract_to_bronze` copies the same pull into bronze with audit
  columns and quarantine, so the silver job can pick the rows up.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.contracts import CRM
from marketlake.functions import pipeline_run_id, utc_date
from marketlake.operators import legacy
from marketlake.operators.enrich import enrich_campaign
from marketlake.operators.quality import any_null, run_metrics
from marketlake.plans.jobs import Warehouse, audit
from marketlake.sinks import tables

TARGET_COLUMNS = legacy.HISTORY_COLUMNS + ["cdc_flag", "_loaded_at", "_stage_date"]
EXTRACT_BRONZE_COLUMNS = [
    "lead_id", "stage", "stage_change_ts", "campaign_id", "deal_value_usd", "owner_region", "last_updated_ts",
    "cdc_flag", "_ingest_ts", "_ingest_date", "_pipeline_run_id",
]


def _target_path(wh: Warehouse) -> str:
    return f"{wh.root}/legacy/crm_stage_history"


def _rejects_path(wh: Warehouse) -> str:
    return f"{wh.root}/legacy/crm_rejects"


def run_legacy_load(spark: SparkSession, extract: DataFrame, wh: Warehouse, since: dt.datetime | None,
                    until: dt.datetime | None = None) -> None:
    """Apply legacy changes updated in ``[since, until)`` to the stage history target.

    ``since=None`` pulls from the beginning (an initial load).  Rejected rows
    are appended with their reason; applied rows carry the load time.
    Source and target row counts are recorded in the audit trail.
    """
    loaded_at = dt.datetime.now(dt.timezone.utc)
    pulled = extract if since is None else legacy.extract_incremental(extract, "last_updated_ts", since)
    if until is not None:
        pulled = pulled.where(F.col("last_updated_ts") < F.lit(until).cast("timestamp"))
    valid, rejects = legacy.split_valid_leads(legacy.normalize_stages(pulled))
    # Rejects are kept by the pulled period, so repeating a load replaces its own.
    period = f"{since.isoformat() if since else 'start'} to {until.isoformat() if until else 'now'}"
    rejects = rejects.withColumn("_loaded_at", F.lit(loaded_at).cast("timestamp")).withColumn("_period", F.lit(period))
    tables.replace_partitions(rejects, _rejects_path(wh), "_period", [period], log=wh.write_log, table="legacy.crm_rejects")
    rows = valid.select(
        *legacy.HISTORY_COLUMNS, "cdc_flag", F.lit(loaded_at).cast("timestamp").alias("_loaded_at"),
        utc_date("stage_change_ts").alias("_stage_date"),
    )
    tables.merge_latest(rows, _target_path(wh), legacy.HISTORY_KEY, "_stage_date", order_by=legacy.change_order(),
                        log=wh.write_log, table="legacy.crm_stage_history")
    source_rows = pulled.count()
    target_rows = read_target(spark, wh).count()
    audit(spark, wh, "legacy_crm", "apply changes", "succeeded", target_rows,
          f"since={since.isoformat() if since else 'start'} source_rows={source_rows} target_rows={target_rows}")


TARGET_SCHEMA = T.StructType([
    T.StructField("lead_id", T.StringType()), T.StructField("stage", T.StringType()),
    T.StructField("stage_change_ts", T.TimestampType()), T.StructField("campaign_id", T.StringType()),
    T.StructField("deal_value_usd", T.DoubleType()), T.StructField("owner_region", T.StringType()),
    T.StructField("lead_note", T.StringType()), T.StructField("last_updated_ts", T.TimestampType()),
    T.StructField("cdc_flag", T.StringType()), T.StructField("_loaded_at", T.TimestampType()),
    T.StructField("_stage_date", T.DateType()),
])


def read_target(spark: SparkSession, wh: Warehouse) -> DataFrame:
    return tables.read(spark, _target_path(wh), TARGET_SCHEMA)


def legacy_history(spark: SparkSession, wh: Warehouse, dimension: DataFrame) -> DataFrame:
    """The stage history target with campaign name and channel type looked up."""
    target = read_target(spark, wh).select(*legacy.HISTORY_COLUMNS)
    return enrich_campaign(target, dimension, "campaign_id")


def extract_bronze_rows(extract: DataFrame, since: dt.datetime, day: dt.date,
                        loaded_at: dt.datetime | None = None) -> tuple[DataFrame, DataFrame]:
    """Bronze and quarantined rows of a legacy pull, audited for load day ``day``."""
    pulled = legacy.normalize_stages(legacy.extract_incremental(extract, "last_updated_ts", since), note_col=None)
    ts = F.current_timestamp() if loaded_at is None else F.lit(loaded_at).cast("timestamp")
    audited = (
        pulled.withColumn("_ingest_ts", ts)
        .withColumn("_ingest_date", F.lit(day.isoformat()).cast("date"))
        .withColumn("_pipeline_run_id", pipeline_run_id(CRM.name, "_ingest_date"))
    )
    bad = any_null(["lead_id", "stage", "stage_change_ts"])
    clean = audited.where(~bad).select(*EXTRACT_BRONZE_COLUMNS)
    quarantined = audited.where(bad).select(*EXTRACT_BRONZE_COLUMNS, "stage_code",
                                            F.lit("missing_required_field").alias("_quarantine_reason"))
    return clean, quarantined


def run_extract_to_bronze(spark: SparkSession, extract: DataFrame, wh: Warehouse, since: dt.datetime,
                          day: dt.date) -> DataFrame:
    """Copy a legacy pull into the legacy part of bronze CRM; a rerun for ``day`` replaces its own load.

    The feed's own landing days lie beside it, so neither load touches the
    other's rows; the silver job reads both.
    """
    loaded_at = dt.datetime.now(dt.timezone.utc)
    clean, quarantined = extract_bronze_rows(extract, since, day, loaded_at)
    path = wh.legacy_extract
    tables.replace_partitions(clean, path, "_ingest_date", [day], log=wh.write_log,
                              table="bronze.crm_legacy_extract")
    tables.replace_partitions(quarantined, f"{wh.root}/quarantine/crm_legacy_extract", "_ingest_date", [day],
                              log=wh.write_log, table="quarantine.crm_legacy_extract")
    stored = spark.read.parquet(path) if tables.partition_values(spark, path, "_ingest_date") else clean.limit(0)
    back = stored.where(F.col("_ingest_date") == F.lit(day.isoformat()).cast("date"))
    tagged = clean.select("_ingest_date", F.lit(False).alias("_bad")).unionByName(
        quarantined.select("_ingest_date", F.lit(True).alias("_bad")))
    day_row = spark.createDataFrame([(day,)], "_ingest_date date").select("_ingest_date", F.lit(None).cast("boolean").alias("_bad"))
    metrics = run_metrics(tagged.unionByName(day_row), "bronze", "crm_legacy_extract")
    tables.append_small(metrics.withColumn("logged_at", F.lit(loaded_at).cast("timestamp")), wh.run_metrics)
    n_clean = back.count()
    audit(spark, wh, "legacy_crm", "extract to bronze", "succeeded", n_clean, f"since={since.isoformat()}")
    return back.select(*[F.col(c) for c in EXTRACT_BRONZE_COLUMNS[:-2]],
                       F.col("_ingest_date").cast("date").alias("_ingest_date"), "_pipeline_run_id")
