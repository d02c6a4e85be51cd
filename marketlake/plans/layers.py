"""Bronze and silver rows as DataFrames, shared by the batch jobs, the streams and the reports.

These builders are lazy: they describe what a layer holds and leave it to
the caller to persist (:mod:`marketlake.plans.jobs`) or aggregate further.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.contracts import (
    EMAIL, FEEDS, LANDING_COLUMNS, FeedContract, get_contract,
)
from marketlake.functions import landing_day, pipeline_run_id
from marketlake.operators.cleanse import drop_null_keys
from marketlake.operators.dedupe import keep_latest, keep_latest_stored, mark_latest
from marketlake.operators.enrich import enrich_campaign
from marketlake.operators.quality import any_null, missing_columns, run_metrics
from marketlake.sources import files
from marketlake.sources.email_csv import parse_email_lines
from marketlake.sources.landed import distinct_stored_records, feed_records, for_landing_days, read_table

AUDIT_COLUMNS = ["_ingest_ts", "_ingest_date", "_pipeline_run_id"]
ENRICHMENT_COLUMNS = ["campaign_name", "channel_type"]


def bronze_columns(contract: FeedContract) -> list[str]:
    return contract.columns + LANDING_COLUMNS + AUDIT_COLUMNS


def silver_columns(contract: FeedContract) -> list[str]:
    return contract.columns + LANDING_COLUMNS + ENRICHMENT_COLUMNS + ["_ingest_date"]


def campaigns(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "campaigns")


def email_parse(spark: SparkSession, root: str, days: Iterable[date | str] | None = None):
    lines = for_landing_days(read_table(spark, root, EMAIL.landed_table), days)
    return parse_email_lines(lines)


def records(spark: SparkSession, root: str, feed: str | FeedContract,
            days: Iterable[date | str] | None = None, distinct: bool = True,
            where: Column | None = None) -> DataFrame:
    """One typed row per landed record of a feed (email: well-formed lines of accepted files).

    ``distinct=False`` may keep exact copies of a record (a file listed
    twice); it suits callers that keep one row per key.  ``where`` picks
    records before copies are removed.
    """
    contract = feed if isinstance(feed, FeedContract) else get_contract(feed)
    if contract is EMAIL:
        rows = email_parse(spark, root, days).rows
        return rows if where is None else rows.where(where)
    return feed_records(spark, root, contract, days, distinct, where)


def stamp_audit(df: DataFrame, contract: FeedContract, loaded_at: datetime | Column | None = None,
                ingest_day: date | str | None = None) -> DataFrame:
    """Add ``_ingest_ts`` (load time), ``_ingest_date`` (landing day) and ``_pipeline_run_id``."""
    ts = F.current_timestamp() if loaded_at is None else (
        loaded_at if isinstance(loaded_at, Column) else F.lit(loaded_at).cast("timestamp"))
    day = landing_day("source_file") if ingest_day is None else F.lit(str(ingest_day)).cast("date")
    return (
        df.withColumn("_ingest_ts", ts)
        .withColumn("_ingest_date", day)
        .withColumn("_pipeline_run_id", pipeline_run_id(contract.name, "_ingest_date"))
    )


@dataclass
class BronzeSplit:
    clean: DataFrame
    quarantined: DataFrame


def bronze_split(recs: DataFrame, contract: FeedContract,
                 loaded_at: datetime | Column | None = None) -> BronzeSplit:
    """Bronze rows (every required column filled) and quarantined rows, both audited."""
    audited = stamp_audit(recs, contract, loaded_at)
    bad = any_null(contract.required)
    clean = audited.where(~bad).select(*bronze_columns(contract))
    quarantined = audited.where(bad).select(
        *bronze_columns(contract),
        F.lit("missing_required_field").alias("_quarantine_reason"),
    )
    return BronzeSplit(clean, quarantined)


def clean_records(spark: SparkSession, root: str, feed: str | FeedContract,
                  days: Iterable[date | str] | None = None, distinct: bool = True,
                  where: Column | None = None) -> DataFrame:
    """Records that fill every required column (and meet ``where``), without audit columns."""
    contract = feed if isinstance(feed, FeedContract) else get_contract(feed)
    filled = ~any_null(contract.required)
    return records(spark, root, contract, days, distinct, filled if where is None else filled & where)


def quarantined_records(spark: SparkSession, root: str, feed: str | FeedContract) -> DataFrame:
    """Records with a null required column: feed, location, reason and which columns are missing."""
    contract = feed if isinstance(feed, FeedContract) else get_contract(feed)
    return records(spark, root, contract, where=any_null(contract.required)).select(
        F.lit(contract.name).alias("source"), "source_file", "line_no",
        F.lit("missing_required_field").alias("_quarantine_reason"),
        missing_columns(contract.required).alias("missing_columns"),
    )


def silver_rows(clean: DataFrame, contract: FeedContract, dim: DataFrame, stored: bool = False) -> DataFrame:
    """Newest delivery per natural key, enriched, with the survivor's landing day.

    Deduplication runs before enrichment so the lookup touches one row per key.
    With ``stored``, ``clean`` reads bronze tables and its rows stay gathered by
    landing day.
    """
    keys = contract.natural_key
    newest = keep_latest_stored(clean, keys, "_ingest_date") if stored else keep_latest(clean, keys)
    latest = drop_null_keys(newest, contract.silver_not_null)
    enriched = enrich_campaign(latest, dim, contract.campaign_key)
    return enriched.withColumn("_ingest_date", landing_day("source_file")).select(*silver_columns(contract))


def silver(spark: SparkSession, root: str, feed: str | FeedContract,
           days: Iterable[date | str] | None = None) -> DataFrame:
    """The silver table of a feed after loading the given landing days (all by default)."""
    contract = feed if isinstance(feed, FeedContract) else get_contract(feed)
    # Exact copies of a record tie and are identical, so the per-key survivor
    # needs no separate pass removing copies.
    return silver_rows(clean_records(spark, root, contract, days, distinct=False), contract, campaigns(spark, root))


@dataclass
class Delivery:
    """What a load takes in.

    ``lines`` has a row per landed line or record: the feed's columns, the
    landing columns, the raw ``line`` where there is one and the ``reason``
    why it cannot be loaded (null when it can).  ``files`` lists the landed
    files where some may hold no record or lines that cannot be loaded.
    """

    lines: DataFrame
    files: DataFrame | None = None


def landed_delivery(spark: SparkSession, root: str, feed: str | FeedContract,
                    days: Iterable[date | str] | None = None) -> Delivery:
    """A feed's delivery from its landed table."""
    contract = feed if isinstance(feed, FeedContract) else get_contract(feed)
    if contract is EMAIL:
        parse = email_parse(spark, root, days)
        return Delivery(parse.lines, parse.files)
    text = F.lit(None).cast("string")
    rows = distinct_stored_records(records(spark, root, contract, days, distinct=False))
    return Delivery(rows.withColumns({"line": text, "reason": text}))


def raw_delivery(spark: SparkSession, landing_root: str, feed: str | FeedContract,
                 days: Iterable[date | str] | None = None, source_prefix: str = "") -> Delivery:
    """A feed's delivery from the files in its landing folders, in the feed's own format."""
    contract = feed if isinstance(feed, FeedContract) else get_contract(feed)
    landed = files.landing_files(spark, landing_root, contract, days, source_prefix)
    if contract is EMAIL:
        return Delivery(parse_email_lines(files.landing_lines(spark, landing_root, contract, days, source_prefix)).lines, landed)
    good, bad = files.read_json_feed(spark, landing_root, contract, days, source_prefix)
    text = F.lit(None).cast("string")
    kept = bad.select(*good.columns, F.col("_corrupt_record").alias("line"), F.lit("unparseable").alias("reason"))
    return Delivery(good.withColumns({"line": text, "reason": text}).unionByName(kept), landed)


def delivery_metrics(delivery: Delivery, contract: FeedContract) -> DataFrame:
    """Run accounting of a delivery per landing day.

    Loadable lines count in ``rows_in`` (clean or quarantined), unloadable
    ones in ``malformed``; every landed file, header-only ones included,
    makes its day appear.
    """
    lines = delivery.lines.select(
        landing_day("source_file").alias("_ingest_date"),
        F.when(F.col("reason").isNull(), any_null(contract.required)).alias("_bad"),
        F.col("reason").isNotNull().alias("_malformed"),
    )
    if delivery.files is not None:
        unknown = F.lit(None).cast("boolean")
        lines = lines.unionByName(delivery.files.select(
            landing_day("source_file").alias("_ingest_date"), unknown.alias("_bad"), unknown.alias("_malformed")))
    return run_metrics(lines, "bronze", contract.name, malformed_col="_malformed")


def feed_metrics(spark: SparkSession, root: str, feed: str | FeedContract,
                 days: Iterable[date | str] | None = None) -> DataFrame:
    """Bronze run accounting per landing day of one feed."""
    contract = feed if isinstance(feed, FeedContract) else get_contract(feed)
    if contract is EMAIL:
        return delivery_metrics(landed_delivery(spark, root, contract, days), contract)
    tagged = records(spark, root, contract, days).select(
        landing_day("source_file").alias("_ingest_date"), any_null(contract.required).alias("_bad"))
    return run_metrics(tagged, "bronze", contract.name)


def business_date(contract: FeedContract) -> Column:
    from marketlake.functions import utc_date

    c = contract.business_time
    return F.col(c) if c == "report_date" else utc_date(c)


def tagged_survivors(spark: SparkSession, root: str, contract: FeedContract) -> DataFrame:
    """Clean records flagged with whether they are their key's survivor over all landing days."""
    return mark_latest(clean_records(spark, root, contract), contract.natural_key)


__all__ = [
    "AUDIT_COLUMNS", "BronzeSplit", "FEEDS", "bronze_columns", "bronze_split", "business_date",
    "campaigns", "clean_records", "email_parse", "feed_metrics", "quarantined_records", "records", "silver",
    "silver_columns", "silver_rows", "stamp_audit", "tagged_survivors",
]
