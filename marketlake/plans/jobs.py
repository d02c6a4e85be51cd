"""Batch jobs that persist the lake: bronze, silver, gold, the daily run and upkeep.

A :class:`Warehouse` names the table locations under one root.  Every job
is idempotent: rerunning a landing day replaces that day's bronze load,
re-upserting it into silver changes nothing (the newest delivery wins
whatever the load order), and a mart refresh replaces exactly the dates it
is given.  Each job appends audit events; each write is logged for
history export.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.contracts import (
    ADS, CAMPAIGN_SCHEMA, CRM, EMAIL, FEEDS, LANDING_FIELDS, WEB, FeedContract, get_contract,
)
from marketlake.functions import landing_day, utc_date
from marketlake.operators import history, marts
from marketlake.operators.dedupe import keep_latest, split_repeated
from marketlake.operators.dimension import upsert_dimension
from marketlake.operators.erasure import without_lines_naming, without_visitors
from marketlake.operators.quality import quarantine_alerts, run_metrics
from marketlake.plans import layers
from marketlake.sinks import tables
from marketlake.sources import files
from marketlake.sources.landed import read_table

AUDIT_SCHEMA = T.StructType([
    T.StructField("event_ts", T.TimestampType()),
    T.StructField("pipeline_name", T.StringType()),
    T.StructField("activity", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("details", T.StringType()),
])

RUN_METRICS_LOG_SCHEMA = T.StructType([
    T.StructField("stage", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("ingest_date", T.DateType()),
    T.StructField("rows_in", T.LongType()),
    T.StructField("rows_clean", T.LongType()),
    T.StructField("rows_quarantined", T.LongType()),
    T.StructField("malformed", T.LongType()),
    T.StructField("logged_at", T.TimestampType()),
])

# Mart table names and the builder of each from the four silver tables.
MART_NAMES = [
    "campaign_roi_daily", "funnel_conversion_by_stage", "attribution_channel_performance",
    "email_engagement_summary",
]

# What identifies a mart row within its date.
MART_KEYS = {
    "campaign_roi_daily": ["campaign_id", "channel"],
    "funnel_conversion_by_stage": ["stage"],
    "attribution_channel_performance": ["channel_type"],
    "email_engagement_summary": ["email_campaign_id"],
}


@dataclass(frozen=True)
class Warehouse:
    """Locations of the managed tables under one root folder."""

    root: str

    def bronze(self, feed: str) -> str:
        return f"{self.root}/bronze/{feed}"

    def quarantine(self, feed: str) -> str:
        return f"{self.root}/quarantine/{feed}"

    def malformed(self, feed: str) -> str:
        return f"{self.root}/malformed/{feed}"

    @property
    def legacy_extract(self) -> str:
        """The part of the CRM feed's bronze rows that the legacy database delivers."""
        return f"{self.root}/bronze/crm_legacy_extract"

    def silver(self, feed: str) -> str:
        return f"{self.root}/silver/{feed}"

    def mart(self, name: str) -> str:
        return f"{self.root}/gold/{name}"

    @property
    def campaigns(self) -> str:
        return f"{self.root}/silver/campaigns"

    @property
    def erased_visitors(self) -> str:
        """Ids of visitors whose rows no load may bring back."""
        return f"{self.root}/governance/erased_visitors"

    @property
    def run_metrics(self) -> str:
        return f"{self.root}/governance/pipeline_run_metrics"

    @property
    def audit_log(self) -> str:
        return f"{self.root}/governance/audit_log"

    @property
    def write_log(self) -> str:
        return f"{self.root}/governance/table_write_log"

    def exports(self, name: str) -> str:
        return f"{self.root}/exports/{name}"


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def audit(spark: SparkSession, wh: Warehouse, pipeline: str, activity: str, status: str,
          row_count: int | None = None, details: str | None = None) -> None:
    """Append one audit event to the trail."""
    row = [(_now(), pipeline, activity, status, row_count, details)]
    tables.append_small(spark.createDataFrame(row, AUDIT_SCHEMA), wh.audit_log)


def read_audit(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """The audit trail: one row per job step and outcome."""
    if not tables.exists(spark, wh.audit_log):
        return spark.createDataFrame([], AUDIT_SCHEMA)
    return tables.read(spark, wh.audit_log, AUDIT_SCHEMA)


def bronze_schema(contract: FeedContract) -> T.StructType:
    return T.StructType(
        list(contract.schema.fields) + LANDING_FIELDS + [
            T.StructField("_ingest_ts", T.TimestampType()),
            T.StructField("_ingest_date", T.DateType()),
            T.StructField("_pipeline_run_id", T.StringType()),
        ]
    )


def quarantine_schema(contract: FeedContract) -> T.StructType:
    return T.StructType(bronze_schema(contract).fields + [T.StructField("_quarantine_reason", T.StringType())])


MALFORMED_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()), T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()), T.StructField("reason", T.StringType()), T.StructField("_ingest_date", T.DateType()),
])


def silver_schema(contract: FeedContract) -> T.StructType:
    return T.StructType(
        list(contract.schema.fields) + LANDING_FIELDS + [
            T.StructField("campaign_name", T.StringType()),
            T.StructField("channel_type", T.StringType()),
            T.StructField("_ingest_date", T.DateType()),
        ]
    )


def check_schema(df: DataFrame, expected: T.StructType, table: str) -> None:
    """Refuse schema drift: names and types must equal the table's, in order."""
    got = [(f.name, f.dataType) for f in df.schema.fields]
    want = [(f.name, f.dataType) for f in expected.fields]
    if got != want:
        raise ValueError(f"schema drift writing {table}: expected {want}, got {got}")
    if tables.partition_values(df.sparkSession, table, "_ingest_date"):
        # Partition columns come last in a stored table, so only names and types count.
        stored = {f.name: f.dataType for f in df.sparkSession.read.parquet(table).schema.fields}
        if stored != dict(want):
            odd = sorted(set(stored.items()) ^ set(want), key=str)
            raise ValueError(f"schema drift: {table} is stored with other columns or types: {odd}")


@dataclass
class BronzeResult:
    feed: str
    days: list[dt.date]
    metrics: DataFrame
    alerts: DataFrame


def _days_of(df: DataFrame) -> list[dt.date]:
    return sorted(r[0] for r in df.select(landing_day("source_file")).distinct().collect() if r[0] is not None)


def erased_visitors(spark: SparkSession, wh: Warehouse) -> DataFrame | None:
    """The stored ids of erased visitors, None before the first erasure."""
    return spark.read.schema("visitor_id string").parquet(wh.erased_visitors) if tables.exists(spark, wh.erased_visitors) else None


def without_erased(lines: DataFrame, ids: DataFrame | None) -> DataFrame:
    """Leave out what belongs to erased visitors: their records, and unreadable lines that name them."""
    if ids is None or "visitor_id" not in lines.columns:
        return lines
    readable = F.col("reason").isNull()
    return without_visitors(lines.where(readable), ids).unionByName(without_lines_naming(lines.where(~readable), ids))


def run_bronze(spark: SparkSession, landed_root: str, wh: Warehouse, feed: str,
               days: Iterable[dt.date | str] | None = None, loaded_at: dt.datetime | None = None) -> BronzeResult:
    """Load landing days of a feed's landed table into bronze, quarantine and run metrics."""
    return load_bronze(spark, wh, feed, layers.landed_delivery(spark, landed_root, feed, days), days, loaded_at)


def load_bronze(spark: SparkSession, wh: Warehouse, feed: str, delivery: layers.Delivery,
                days: Iterable[dt.date | str] | None = None, loaded_at: dt.datetime | None = None) -> BronzeResult:
    """Write a delivery to bronze, quarantine, malformed lines and run metrics.

    The delivery is parsed once and persisted, so the writes and the counts
    share one read of the landed data.  All three tables are partitioned by
    ``_ingest_date``; a rerun of a day replaces its earlier load.  A day with
    no records writes no rows and logs zeros.
    """
    contract = get_contract(feed)
    loaded_at = loaded_at or _now()
    lines = without_erased(delivery.lines, erased_visitors(spark, wh)).persist(StorageLevel.MEMORY_AND_DISK)
    delivery = layers.Delivery(lines, delivery.files)
    recs = lines.where(F.col("reason").isNull()).select(*contract.columns, "source_file", "line_no", "landed_at")
    malformed = lines.where(F.col("reason").isNotNull()).select(
        "source_file", "line_no", "line", "reason", landing_day("source_file").alias("_ingest_date"))
    split = layers.bronze_split(recs, contract, loaded_at)
    load_days = [dt.date.fromisoformat(str(d)) for d in days] if days is not None else _days_of(lines)
    if delivery.files is not None:
        load_days = sorted(set(load_days) | set(_days_of(delivery.files)))

    check_schema(split.clean, bronze_schema(contract), wh.bronze(feed))
    targets = [(split.clean, wh.bronze(feed), "bronze"), (split.quarantined, wh.quarantine(feed), "quarantine")]
    if delivery.files is not None:
        targets.append((malformed, wh.malformed(feed), "malformed"))
    for rows, path, table in targets:
        tables.replace_partitions(rows, path, "_ingest_date", load_days, log=wh.write_log, table=f"{table}.{feed}")

    metrics = layers.delivery_metrics(delivery, contract)
    day_rows = spark.createDataFrame([(d,) for d in load_days], "ingest_date date")
    zeros = day_rows.select(F.lit("bronze").alias("stage"), F.lit(contract.name).alias("source"), "ingest_date",
                            *[F.lit(0).cast("long").alias(c) for c in
                              ("rows_in", "rows_clean", "rows_quarantined", "malformed")])
    metrics = (
        metrics.unionByName(zeros).groupBy("stage", "source", "ingest_date")
        .agg(*[F.sum(c).cast("long").alias(c) for c in ("rows_in", "rows_clean", "rows_quarantined", "malformed")])
        .withColumn("logged_at", F.lit(loaded_at).cast("timestamp"))
    )
    tables.append_small(metrics, wh.run_metrics)
    lines.unpersist()
    logged = tables.read(spark, wh.run_metrics, RUN_METRICS_LOG_SCHEMA).where(
        (F.col("source") == contract.name) & (F.col("logged_at") == F.lit(loaded_at).cast("timestamp")))
    alerts = quarantine_alerts(logged)
    n_alerts = alerts.count()
    audit(spark, wh, "bronze", f"ingest {contract.name}", "succeeded", None,
          f"days={len(load_days)} alerts={n_alerts}")
    return BronzeResult(contract.name, load_days, logged.drop("logged_at"), alerts)


def read_bronze(spark: SparkSession, wh: Warehouse, feed: str,
                days: Iterable[dt.date | str] | None = None) -> DataFrame:
    contract = get_contract(feed)
    schema = bronze_schema(contract)
    # A partitioned read lists the partition column last; keep the table's column order.
    df = tables.read(spark, wh.bronze(feed), schema).select(*schema.fieldNames())
    if days is not None:
        df = df.where(F.col("_ingest_date").isin([dt.date.fromisoformat(str(d)) for d in days]))
    return df


LEGACY_EXTRACT_SCHEMA = T.StructType([
    T.StructField("lead_id", T.StringType()), T.StructField("stage", T.StringType()),
    T.StructField("stage_change_ts", T.TimestampType()), T.StructField("campaign_id", T.StringType()),
    T.StructField("deal_value_usd", T.DoubleType()), T.StructField("owner_region", T.StringType()),
    T.StructField("last_updated_ts", T.TimestampType()), T.StructField("cdc_flag", T.StringType()),
    T.StructField("_ingest_ts", T.TimestampType()), T.StructField("_ingest_date", T.DateType()),
    T.StructField("_pipeline_run_id", T.StringType()),
])


def legacy_deliveries(spark: SparkSession, wh: Warehouse, days: Iterable[dt.date | str] | None = None) -> DataFrame:
    """The legacy database's CRM rows in the shape of the feed's bronze table.

    A row counts as delivered when it was last updated.  Of several rows with
    one key the latest update stays, then an update over an insert.
    """
    schema = bronze_schema(CRM)
    if not tables.partition_values(spark, wh.legacy_extract, "_ingest_date"):
        return spark.createDataFrame([], schema)
    rows = tables.read(spark, wh.legacy_extract, LEGACY_EXTRACT_SCHEMA)
    if days is not None:
        rows = rows.where(F.col("_ingest_date").isin([dt.date.fromisoformat(str(d)) for d in days]))
    order = ["last_updated_ts", "cdc_flag", "deal_value_usd", "campaign_id", "owner_region", "_ingest_date"]
    shaped = keep_latest(rows, CRM.natural_key, order).withColumns({
        "source_file": F.concat(F.lit("crm_legacy_extract/dt="), F.col("_ingest_date").cast("string")),
        "landed_at": F.col("last_updated_ts"),
    })
    known = [F.col(f.name) if f.name in shaped.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in schema]
    return shaped.select(*known)


def run_silver(spark: SparkSession, wh: Warehouse, feed: str, days: Iterable[dt.date | str] | None,
               dimension: DataFrame) -> None:
    """Upsert bronze landing days into silver: newest delivery per key, enriched.

    ``days=None`` loads every bronze day in one batch; the result is the
    same as loading them one at a time in any order.  The CRM feed includes
    what the legacy database delivered on those days.
    """
    contract = get_contract(feed)
    clean = read_bronze(spark, wh, feed, days)
    if contract is CRM:
        clean = clean.unionByName(legacy_deliveries(spark, wh, days).hint("rebalance", "_ingest_date"))
    rows = layers.silver_rows(clean, contract, dimension, stored=True)
    check_schema(rows, silver_schema(contract), wh.silver(feed))
    tables.merge_latest(rows, wh.silver(feed), contract.natural_key, "_ingest_date", log=wh.write_log,
                        table=f"silver.{feed}", gathered=True)
    audit(spark, wh, "silver", f"upsert {contract.name}", "succeeded", None,
          "days=all" if days is None else f"days={','.join(str(d) for d in days)}")


def read_silver(spark: SparkSession, wh: Warehouse, feed: str) -> DataFrame:
    contract = get_contract(feed)
    if not tables.exists(spark, wh.silver(feed)):
        return spark.createDataFrame([], silver_schema(contract))
    return tables.read_latest(spark, wh.silver(feed), silver_schema(contract), contract.natural_key, "_ingest_date")


def settle_silver(spark: SparkSession, wh: Warehouse, feed: str) -> None:
    """Merge what a stream has queued for silver; jobs that rewrite the table start with this."""
    contract = get_contract(feed)
    tables.merge_queued(spark, wh.silver(feed), silver_schema(contract), contract.natural_key, "_ingest_date",
                        log=wh.write_log, table=f"silver.{feed}")


def read_campaigns(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """The stored campaign dimension, empty before its first load."""
    if not tables.exists(spark, wh.campaigns):
        return spark.createDataFrame([], CAMPAIGN_SCHEMA)
    return tables.read(spark, wh.campaigns, CAMPAIGN_SCHEMA)


def update_campaigns(spark: SparkSession, wh: Warehouse, changes: DataFrame) -> None:
    """Apply type 1 changes to the stored campaign dimension, in place; repeating them changes nothing."""
    rows = upsert_dimension(read_campaigns(spark, wh), changes)
    tables.overwrite(rows, wh.campaigns, log=wh.write_log, table="silver.campaigns")
    audit(spark, wh, "silver", "update campaigns", "succeeded", read_campaigns(spark, wh).count())


def mart_drift(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Per mart and date, whether the stored rows still equal a recomputation from current silver."""
    frames = []
    for name, current in build_marts(spark, wh).items():
        stored = tables.read(spark, wh.mart(name), current.schema) if tables.exists(spark, wh.mart(name)) else current.limit(0)
        drift = marts.mart_drift(stored, current, MART_KEYS[name])
        frames.append(drift.select(F.lit(name).alias("mart"), "metric_date", "stored_rows", "current_rows", "stale"))
    return reduce(DataFrame.unionByName, frames)


def on_dates(column: str, dates: Sequence[dt.date]) -> Column:
    """Rows whose time lies on one of the UTC dates.

    The plain bounds on the column reach the Parquet scan, which skips row
    groups outside them; the exact test on the date follows.
    """
    if not dates:
        return F.lit(False)
    midnight = dt.datetime.combine(min(dates), dt.time(), dt.timezone.utc)
    end = dt.datetime.combine(max(dates), dt.time(), dt.timezone.utc) + dt.timedelta(days=1)
    ts = F.col(column)
    return (ts >= F.lit(midnight)) & (ts < F.lit(end)) & utc_date(column).isin(list(dates))


def build_marts(spark: SparkSession, wh: Warehouse, dates: Sequence[dt.date] | None = None) -> dict[str, DataFrame]:
    """The four marts from current silver, restricted to ``dates`` when given."""
    ads, web, crm, email = (read_silver(spark, wh, f.name) for f in (ADS, WEB, CRM, EMAIL))
    if dates is not None:
        wanted = list(dates)
        ads = ads.where(F.col("report_date").isin(wanted))
        web = web.where(on_dates("event_ts", wanted))
        crm = crm.where(on_dates("stage_change_ts", wanted))
        email = email.where(on_dates("event_ts", wanted))
    roi = marts.campaign_roi(marts.campaign_spend(ads), marts.won_revenue(crm))
    return {
        "campaign_roi_daily": roi,
        "funnel_conversion_by_stage": marts.funnel_by_stage(crm, ordered=False),
        "attribution_channel_performance": marts.channel_attribution(web),
        "email_engagement_summary": marts.email_engagement(email),
    }


def refresh_marts(spark: SparkSession, wh: Warehouse, dates: Iterable[dt.date]) -> DataFrame:
    """Replace exactly ``dates`` in each mart; a date that recomputes to nothing is cleared.

    Mart rows are clustered by ``metric_date`` within the written files.
    Returns, per mart and date, the number of rows the mart holds afterwards.
    """
    dates = sorted(set(dates))

    def write(item: tuple[str, DataFrame]) -> None:
        name, df = item
        clustered = df.sortWithinPartitions("metric_date")
        tables.replace_partitions(clustered, wh.mart(name), "metric_date", dates, log=wh.write_log,
                                  table=f"gold.{name}")

    in_parallel(write, build_marts(spark, wh, dates).items())
    audit(spark, wh, "gold", "refresh marts", "succeeded", None, f"dates={len(dates)}")
    return mart_row_counts(spark, wh, dates)


def mart_row_counts(spark: SparkSession, wh: Warehouse, dates: Sequence[dt.date]) -> DataFrame:
    grid = spark.createDataFrame([(m, d) for m in MART_NAMES for d in dates], "mart string, metric_date date")
    counts = []
    for name in MART_NAMES:
        if tables.exists(spark, wh.mart(name)):
            df = spark.read.schema("metric_date date").parquet(wh.mart(name))
            counts.append(df.where(F.col("metric_date").isin(list(dates))).groupBy("metric_date").count()
                          .select(F.lit(name).alias("mart"), "metric_date", F.col("count").alias("row_count")))
    if not counts:
        return grid.withColumn("row_count", F.lit(0).cast("long"))
    all_counts = reduce(DataFrame.unionByName, counts)
    return grid.join(all_counts, ["mart", "metric_date"], "left").select(
        "mart", "metric_date", F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"))


def business_span(spark: SparkSession, wh: Warehouse) -> tuple[dt.date, dt.date] | None:
    """First and last business date held by the four silver tables (None when all are empty)."""
    frames = [read_silver(spark, wh, c.name).select(layers.business_date(c).alias("d"))
              for c in (ADS, WEB, CRM, EMAIL)]
    row = reduce(DataFrame.unionByName, frames).agg(F.min("d"), F.max("d")).first()
    return None if row[0] is None else (row[0], row[1])


def business_dates(spark: SparkSession, wh: Warehouse) -> list[dt.date]:
    """Every business date that one of the four silver tables holds."""
    frames = [read_silver(spark, wh, c.name).select(layers.business_date(c).alias("d")) for c in (ADS, WEB, CRM, EMAIL)]
    return sorted(r[0] for r in reduce(DataFrame.unionByName, frames).distinct().collect() if r[0] is not None)


def date_range(start: dt.date, end: dt.date) -> list[dt.date]:
    return [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]


def gold_refresh(spark: SparkSession, wh: Warehouse, start: dt.date, end: dt.date) -> DataFrame:
    """Rebuild the four marts for every date from ``start`` to ``end`` inclusive."""
    return refresh_marts(spark, wh, date_range(start, end))


def touched_pairs(spark: SparkSession, landed_root: str, day: dt.date | str,
                  feeds: Sequence[FeedContract] | None = None) -> list[tuple[str, dt.date]]:
    """(feed, business date) pairs that clean records landed on ``day`` fall on.

    One pass over each feed's records of the day; the result is bounded by
    feeds times calendar dates, so it is brought back to plan the refresh.
    """
    frames = [
        layers.clean_records(spark, landed_root, c, [day]).select(
            F.lit(c.name).alias("source"), layers.business_date(c).alias("d"))
        for c in feeds or [ADS, WEB, CRM, EMAIL]
    ]
    if not frames:
        return []
    rows = reduce(DataFrame.unionByName, frames).distinct().collect()
    return sorted((r["source"], r["d"]) for r in rows if r["d"] is not None)


def touched_dates(spark: SparkSession, landed_root: str, day: dt.date | str,
                  feeds: Sequence[FeedContract] | None = None) -> list[dt.date]:
    """Business dates that clean records landed on ``day`` fall on, over the given feeds."""
    return sorted({d for _, d in touched_pairs(spark, landed_root, day, feeds)})


def late_data_refresh(spark: SparkSession, landed_root: str, wh: Warehouse, day: dt.date | str) -> DataFrame:
    """Refresh the marts for every business date that landing day ``day`` touches (not a range)."""
    return refresh_marts(spark, wh, touched_dates(spark, landed_root, day))


def in_parallel(fn, items, workers: int = 4) -> list:
    """Run ``fn`` over ``items`` from a few driver threads, so the Spark jobs of
    independent tables overlap on the cluster; the first failure is raised."""
    items = list(items)
    if len(items) <= 1:
        return [fn(i) for i in items]
    with ThreadPoolExecutor(max_workers=max(1, min(workers, len(items)))) as pool:
        return list(pool.map(fn, items))


def backfill(spark: SparkSession, landed_root: str, wh: Warehouse, feeds: Sequence[FeedContract] | None = None,
             loaded_at: dt.datetime | None = None, parallelism: int = 4) -> None:
    """Load every landing day of the feeds through bronze and silver in one batch each, feeds side by side."""
    dim = layers.campaigns(spark, landed_root)

    def load(c: FeedContract) -> None:
        run_bronze(spark, landed_root, wh, c.name, None, loaded_at)
        run_silver(spark, wh, c.name, None, dim)

    in_parallel(load, feeds or [ADS, WEB, CRM, EMAIL], parallelism)


def active_feeds(spark: SparkSession, landed_root: str) -> list[str]:
    control = read_table(spark, landed_root, "feed_control")
    return sorted(r[0] for r in control.where(F.col("is_active") == 1).select("source_name").collect())


def run_daily(spark: SparkSession, landed_root: str, wh: Warehouse, day: dt.date | str,
              parallelism: int = 4) -> DataFrame:
    """The daily run for landing day ``day``.

    Every active feed runs bronze then silver, up to ``parallelism`` feeds
    at a time.  Only when every feed succeeded are the marts refreshed, for
    each business date the day's clean records touch.  Returns one row per
    active feed with its run metrics and how many business dates it touched.
    """
    day = dt.date.fromisoformat(str(day))
    feeds = active_feeds(spark, landed_root)
    if unknown := [f for f in feeds if f not in FEEDS]:
        audit(spark, wh, "daily", f"run {day}", "failed", None, f"active feeds without a contract: {unknown}")
        raise ValueError(f"active feeds without a contract: {', '.join(unknown)}")
    dim = layers.campaigns(spark, landed_root)

    def load(feed: str) -> BronzeResult:
        try:
            result = run_bronze(spark, landed_root, wh, feed, [day])
            run_silver(spark, wh, feed, [day], dim)
        except Exception as exc:
            audit(spark, wh, "daily", f"load {feed}", "failed", None, str(exc)[:500])
            raise
        return result

    audit(spark, wh, "daily", f"run {day}", "started")
    try:
        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            results = list(pool.map(load, feeds))
    except Exception as exc:
        audit(spark, wh, "daily", f"run {day}", "failed", None, str(exc)[:500])
        raise
    contracts = [get_contract(f) for f in feeds]
    pairs = touched_pairs(spark, landed_root, day, contracts)
    refresh_marts(spark, wh, sorted({d for _, d in pairs}))
    audit(spark, wh, "daily", f"run {day}", "succeeded")

    columns = ["source", "ingest_date", "rows_in", "rows_clean", "rows_quarantined", "malformed", "business_dates"]
    if not results:
        return spark.createDataFrame([], "source string, ingest_date date, rows_in long, rows_clean long, "
                                         "rows_quarantined long, malformed long, business_dates long")
    metrics = reduce(DataFrame.unionByName, [r.metrics for r in results])
    per_feed = spark.createDataFrame(
        [(c.name, len({d for s, d in pairs if s == c.name})) for c in contracts], "source string, business_dates long")
    return metrics.join(per_feed, "source", "left").select(*columns)


def replay_day(spark: SparkSession, landed_root: str, wh: Warehouse, feed: str, day: dt.date | str) -> DataFrame:
    """Rerun bronze and silver for one past landing day of a feed and return silver afterwards."""
    run_bronze(spark, landed_root, wh, feed, [day])
    run_silver(spark, wh, feed, [day], layers.campaigns(spark, landed_root))
    return read_silver(spark, wh, feed)


def compact_table(spark: SparkSession, wh: Warehouse, feed: str, rows_per_file: int) -> DataFrame:
    """Rewrite a bronze table into files of at most ``rows_per_file`` rows; returns it read back."""
    contract = get_contract(feed)
    tables.compact(spark, wh.bronze(feed), "_ingest_date", rows_per_file, bronze_schema(contract),
                   log=wh.write_log, table=f"bronze.{feed}")
    return read_bronze(spark, wh, feed)


def expire_bronze(spark: SparkSession, wh: Warehouse, feed: str, as_of: dt.datetime,
                  retain_hours: float = 720) -> DataFrame:
    """Drop bronze versions superseded before the retention window; returns counts before and after.

    A key that was delivered once has nothing to expire, so only the versions
    of repeated keys are compared; the other rows stay where they lie.
    """
    contract = get_contract(feed)
    rows = read_bronze(spark, wh, feed)
    once, repeated = split_repeated(rows, contract.natural_key)
    flagged = history.expire_versions(repeated, contract.natural_key, as_of, retain_hours).persist(StorageLevel.MEMORY_AND_DISK)
    records = rows.count()
    # Landing days bound the number of groups.
    days = {r[0]: r[1] for r in flagged.where("_expired").groupBy("_ingest_date").count().collect()}
    expired = sum(days.values())
    if days:
        kept = once.unionByName(flagged.where("not _expired").drop("_expired").hint("rebalance", "_ingest_date"))
        tables.replace_partitions(kept, wh.bronze(feed), "_ingest_date", days, log=wh.write_log,
                                  table=f"bronze.{feed}", gathered=True)
    flagged.unpersist()
    return spark.createDataFrame([(contract.name, records, records - expired, expired)],
                                 "source string, records long, kept long, expired long")


def export_history(spark: SparkSession, wh: Warehouse, as_of: dt.date, n: int = 5) -> DataFrame:
    """Write the ``n`` newest write operations of each table to a dated JSON export; return it read back."""
    log = tables.read(spark, wh.write_log, tables.WRITE_LOG_SCHEMA)
    recent = history.recent_history(log, n).select(
        "table", "version", F.date_format("timestamp", "yyyy-MM-dd HH:mm:ss").alias("timestamp"), "operation", "user")
    target = f"{wh.exports('table_history')}/dt={as_of.isoformat()}"
    recent.coalesce(1).write.mode("overwrite").json(target)
    return spark.read.schema("table string, version long, timestamp string, operation string, user string").json(target)


def weekly_upkeep(spark: SparkSession, wh: Warehouse, as_of: dt.datetime, retain_hours: float = 720,
                  rows_per_file: int = 1_000_000) -> DataFrame:
    """Weekly upkeep: expire old versions, compact bronze and silver, re-cluster marts, export history.

    Returns, per feed, the clean bronze records before expiry and how many
    were kept or expired.
    """
    def upkeep_feed(c: FeedContract) -> DataFrame:
        if not tables.exists(spark, wh.bronze(c.name)):
            return spark.createDataFrame([(c.name, 0, 0, 0)], "source string, records long, kept long, expired long")
        counts = expire_bronze(spark, wh, c.name, as_of, retain_hours)
        tables.compact(spark, wh.bronze(c.name), "_ingest_date", rows_per_file, bronze_schema(c),
                       log=wh.write_log, table=f"bronze.{c.name}")
        if tables.exists(spark, wh.silver(c.name)):
            settle_silver(spark, wh, c.name)
            tables.compact(spark, wh.silver(c.name), "_ingest_date", rows_per_file, silver_schema(c),
                           log=wh.write_log, table=f"silver.{c.name}")
        return counts

    def upkeep_mart(name: str) -> None:
        # Marts are partitioned by metric_date, so each file holds one date;
        # compaction leaves at most a few files per date, sorted within.
        mart = spark.read.parquet(wh.mart(name))
        tables.compact(spark, wh.mart(name), "metric_date", rows_per_file, mart.schema,
                       log=wh.write_log, table=f"gold.{name}")

    counts = in_parallel(upkeep_feed, (ADS, WEB, CRM, EMAIL))
    in_parallel(upkeep_mart, [m for m in MART_NAMES if tables.exists(spark, wh.mart(m))])
    if tables.exists(spark, wh.write_log):
        export_history(spark, wh, as_of.date())
    audit(spark, wh, "upkeep", "weekly upkeep", "succeeded")
    return reduce(DataFrame.unionByName, counts)


def land_feeds(spark: SparkSession, landed_root: str, target_root: str) -> DataFrame:
    """Copy the records of every feed with a contract, active or not, into ``target_root`` in the landing layout.

    Each feed is written in its contract's format (NDJSON, or CSV with its
    header line) to ``<target>/<feed>/dt=<day>/...``.  Returns, read back from
    the target, per feed and landing day the files and records found there.
    """
    if target_root.rstrip("/") == landed_root.rstrip("/"):
        raise ValueError("the landing copy needs a target folder distinct from its source")
    listed = read_table(spark, landed_root, "feed_control").select("source_name", "file_format")
    formats = {r["source_name"]: r["file_format"] for r in listed.collect()}
    frames = []
    for name in FEEDS:
        contract = get_contract(name)
        fmt = formats.get(name, contract.file_format)
        if fmt != contract.file_format:
            raise ValueError(f"feed {name}: control says {fmt}, contract says {contract.file_format}")
        landed = read_table(spark, landed_root, contract.landed_table)
        written = files.land_files(files.record_lines(landed, contract), target_root, contract)
        written.write.format("noop").mode("overwrite").save()
        frames.append(files.landed_file_counts(spark, target_root, contract))
    return reduce(DataFrame.unionByName, frames)
