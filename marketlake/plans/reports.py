"""Read-only reports over the landed feeds: bronze, silver, marts, rule flags and history.

Every function takes the folder holding the landed tables and returns a
lazy DataFrame.  Parameters that a report needs (a landing day, a cutoff,
a snapshot time) are explicit arguments; the ``*_latest`` helpers in
:mod:`marketlake.plans.defaults` derive sensible values from the data.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.contracts import (
    ADS, CRM, CRM_STAGES, EMAIL, EMAIL_EVENT_TYPES, LANDING_COLUMNS, WEB, get_contract,
)
from marketlake.functions import landing_day
from marketlake.operators import history, legacy, marts
from marketlake.operators.cleanse import pseudonymize
from marketlake.operators.dedupe import keep_latest
from marketlake.operators.dimension import upsert_dimension
from marketlake.operators.enrich import enrich_campaign
from marketlake.operators.quality import (
    any_null, check_allowed_values, check_freshness, check_range, flag_rows, orphan_references,
    quarantine_alerts,
)
from marketlake.plans import layers
from marketlake.sources.landed import read_table

FEED_ORDER = [ADS, WEB, CRM, EMAIL]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


# ---------------------------------------------------------------- bronze ---

def bronze(spark: SparkSession, root: str, feed: str, days=None, loaded_at=None) -> DataFrame:
    """Bronze rows of a feed for the given landing days (all by default)."""
    contract = get_contract(feed)
    return layers.bronze_split(layers.records(spark, root, contract, days), contract, loaded_at).clean


def email_rows(spark: SparkSession, root: str) -> DataFrame:
    return layers.email_parse(spark, root).rows


def email_malformed(spark: SparkSession, root: str) -> DataFrame:
    return layers.email_parse(spark, root).malformed


def email_headers(spark: SparkSession, root: str) -> DataFrame:
    return layers.email_parse(spark, root).files


def required_field_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return _union([layers.quarantined_records(spark, root, c) for c in FEED_ORDER])


def feed_run_metrics(spark: SparkSession, root: str, days=None) -> DataFrame:
    return _union([layers.feed_metrics(spark, root, c, days) for c in FEED_ORDER])


def quarantine_ratio_alerts(spark: SparkSession, root: str) -> DataFrame:
    return quarantine_alerts(feed_run_metrics(spark, root))


def touched_business_dates(spark: SparkSession, root: str, days=None) -> DataFrame:
    """Per feed and landing day, the business dates its clean records fall on."""
    frames = []
    for c in FEED_ORDER:
        clean = layers.clean_records(spark, root, c, days)
        frames.append(
            clean.groupBy(landing_day("source_file").alias("ingest_date"),
                          layers.business_date(c).alias("business_date"))
            .agg(F.count(F.lit(1)).alias("records"))
            .select(F.lit(c.name).alias("source"), "ingest_date", "business_date", "records",
                    F.datediff("ingest_date", "business_date").alias("days_late"))
        )
    return _union(frames)


def feed_load_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Per feed and landing day: records = malformed + quarantined + superseded + surviving."""
    frames = []
    for c in FEED_ORDER:
        survivors = (
            layers.tagged_survivors(spark, root, c)
            .groupBy(landing_day("source_file").alias("ingest_date"))
            .agg(F.count_if(~F.col("_is_latest")).alias("superseded"),
                 F.count_if(F.col("_is_latest")).alias("surviving"))
        )
        m = layers.feed_metrics(spark, root, c).join(survivors, "ingest_date", "left")
        superseded = F.coalesce(F.col("superseded"), F.lit(0)).cast("long")
        surviving = F.coalesce(F.col("surviving"), F.lit(0)).cast("long")
        records = (F.col("rows_in") + F.col("malformed")).cast("long")
        frames.append(m.select(
            "source", "ingest_date", records.alias("records"), F.col("malformed"),
            F.col("rows_quarantined").alias("quarantined"), superseded.alias("superseded"),
            surviving.alias("surviving"),
            (records == F.col("malformed") + F.col("rows_quarantined") + superseded + surviving).alias("balanced"),
        ))
    return _union(frames)


# ---------------------------------------------------------------- silver ---

def dedupe_latest(spark: SparkSession, root: str, feed: str) -> DataFrame:
    contract = get_contract(feed)
    clean = layers.clean_records(spark, root, contract, distinct=False)
    return keep_latest(clean, contract.natural_key).select(*contract.columns, *LANDING_COLUMNS)


def web_campaign_enrich(spark: SparkSession, root: str) -> DataFrame:
    clean = layers.clean_records(spark, root, WEB)
    return enrich_campaign(clean, layers.campaigns(spark, root), WEB.campaign_key).select(
        "event_id", "source_file", "line_no", "utm_campaign_id", "campaign_name", "channel_type")


def web_visitor_pseudonymize(spark: SparkSession, root: str, salt: str) -> DataFrame:
    web = pseudonymize(layers.silver(spark, root, WEB), ["visitor_id", "session_id"], salt)
    return web.select(
        "event_id", F.col("visitor_id").alias("visitor_key"), F.col("session_id").alias("session_key"),
        "event_ts", "event_type", "page_url", "utm_campaign_id", "channel_type",
    )


# ------------------------------------------------------------------ gold ---

def won_revenue_daily(spark: SparkSession, root: str) -> DataFrame:
    return marts.won_revenue(layers.silver(spark, root, CRM)).select(
        "metric_date", "campaign_id", "revenue_usd", "deals_won")


def campaign_spend_daily(spark: SparkSession, root: str) -> DataFrame:
    return marts.campaign_spend(layers.silver(spark, root, ADS)).select(
        "metric_date", "campaign_id", "channel", "campaign_name", "channel_type", "spend_usd", "impressions",
        "clicks", "conversions")


def campaign_roi_daily(spark: SparkSession, root: str) -> DataFrame:
    spend = marts.campaign_spend(layers.silver(spark, root, ADS))
    won = marts.won_revenue(layers.silver(spark, root, CRM))
    return marts.campaign_roi(spend, won)


def funnel_by_stage_daily(spark: SparkSession, root: str) -> DataFrame:
    return marts.funnel_by_stage(layers.silver(spark, root, CRM))


def funnel_stage_conversion(spark: SparkSession, root: str) -> DataFrame:
    return marts.funnel_conversion(marts.funnel_by_stage(layers.silver(spark, root, CRM), ordered=False))


def channel_attribution_daily(spark: SparkSession, root: str) -> DataFrame:
    return marts.channel_attribution(layers.silver(spark, root, WEB))


def channel_attribution_with_spend(spark: SparkSession, root: str) -> DataFrame:
    attribution = marts.channel_attribution(layers.silver(spark, root, WEB))
    spend = marts.channel_spend(layers.silver(spark, root, ADS))
    return marts.channel_attribution_with_spend(attribution, spend)


def email_engagement_daily(spark: SparkSession, root: str) -> DataFrame:
    return marts.email_engagement(layers.silver(spark, root, EMAIL))


def campaign_full_funnel(spark: SparkSession, root: str) -> DataFrame:
    return marts.campaign_full_funnel(*(layers.silver(spark, root, c) for c in FEED_ORDER))


def campaign_budget_pacing(spark: SparkSession, root: str) -> DataFrame:
    """Spend against budget per campaign and day, budgets from the dimension with every change applied."""
    dimension = upsert_dimension(read_table(spark, root, "campaigns"), read_table(spark, root, "campaign_changes"))
    return marts.budget_pacing(layers.silver(spark, root, ADS), dimension)


def web_visitors_approx(spark: SparkSession, root: str) -> DataFrame:
    return marts.channel_visitors_approx(layers.silver(spark, root, WEB))


def campaign_reach_approx(spark: SparkSession, root: str) -> DataFrame:
    return marts.campaign_reach_approx(dedupe_latest(spark, root, WEB.name))


# --------------------------------------------------------------- quality ---

def ad_spend_range_flags(spark: SparkSession, root: str) -> DataFrame:
    rule = ADS.rules[2]
    outside = check_range(rule["column"], rule["min"], rule["max"])
    return flag_rows(layers.clean_records(spark, root, ADS, where=outside), "range_check",
                     ["campaign_id", "channel", "report_date", "spend_usd", "source_file", "line_no"])


def crm_stage_value_flags(spark: SparkSession, root: str) -> DataFrame:
    unknown = check_allowed_values("stage", CRM_STAGES)
    return flag_rows(layers.clean_records(spark, root, CRM, where=unknown), "allowed_values",
                     ["lead_id", "stage", "stage_change_ts", "source_file", "line_no"])


def email_event_type_flags(spark: SparkSession, root: str) -> DataFrame:
    unknown = check_allowed_values("event_type", EMAIL_EVENT_TYPES)
    return flag_rows(layers.clean_records(spark, root, EMAIL, where=unknown), "allowed_values",
                     ["engagement_id", "email_campaign_id", "event_type", "source_file", "line_no"])


def crm_campaign_orphans(spark: SparkSession, root: str) -> DataFrame:
    clean = layers.clean_records(spark, root, CRM, where=F.col("campaign_id").isNotNull())
    orphans = orphan_references(clean, "campaign_id", layers.campaigns(spark, root), "campaign_id",
                                count_distinct="lead_id")
    return orphans.select("campaign_id", "records", "leads", F.lit("referential_integrity").alias("rule"))


def web_freshness_alert(spark: SparkSession, root: str, as_of: datetime) -> DataFrame:
    # Copies of a record do not change the newest time.
    landed = layers.clean_records(spark, root, WEB, distinct=False, where=F.col("landed_at") <= F.lit(as_of).cast("timestamp"))
    return check_freshness(landed, "event_ts", 3, as_of)


def feed_rule_report(spark: SparkSession, root: str) -> DataFrame:
    """Violations per catalog rule (freshness aside), zero counts included.

    Each feed is scanned once: one aggregate yields its not-null,
    uniqueness and value-rule counts.
    """
    frames = []
    for c in FEED_ORDER:
        recs = layers.records(spark, root, c)
        bad = any_null(c.required)
        aggs = {}
        for rule in c.rules:
            if rule["rule"] == "not_null":
                aggs["not_null"] = F.count_if(any_null(rule["columns"]))
            elif rule["rule"] == "uniqueness":
                aggs["uniqueness"] = F.count_if(~bad) - F.count_distinct(F.when(~bad, F.struct(*rule["columns"])))
            elif rule["rule"] == "range_check":
                aggs["range_check"] = F.count_if(~bad & check_range(rule["column"], rule["min"], rule["max"]))
            elif rule["rule"] == "allowed_values":
                aggs["allowed_values"] = F.count_if(~bad & check_allowed_values(rule["column"], rule["values"]))
        counted = recs.agg(*[v.cast("long").alias(k) for k, v in aggs.items()])
        actions = {r["rule"]: r["action"] for r in c.rules}
        rows = [
            counted.select(F.lit(c.name).alias("source"), F.lit(k).alias("rule"), F.lit(actions[k]).alias("action"),
                           F.col(k).alias("violations"))
            for k in aggs
        ]
        if any(r["rule"] == "referential_integrity" for r in c.rules):
            orphans = crm_campaign_orphans(spark, root).agg(
                F.coalesce(F.sum("records"), F.lit(0)).cast("long").alias("violations"))
            rows.append(orphans.select(F.lit(c.name).alias("source"), F.lit("referential_integrity").alias("rule"),
                                       F.lit(actions["referential_integrity"]).alias("action"), "violations"))
        frames.extend(rows)
    return _union(frames)


# --------------------------------------------------------------- history ---

def ads_history(spark: SparkSession, root: str) -> DataFrame:
    return layers.clean_records(spark, root, ADS).select(*ADS.columns, *LANDING_COLUMNS)


def ads_snapshot_as_of(spark: SparkSession, root: str, as_of: datetime) -> DataFrame:
    return history.snapshot_as_of(ads_history(spark, root), ADS.natural_key, as_of)


def ads_snapshot_diff(spark: SparkSession, root: str, t1: datetime, t2: datetime) -> DataFrame:
    h = ads_history(spark, root)
    return history.snapshot_diff(history.snapshot_as_of(h, ADS.natural_key, t2),
                                 history.snapshot_as_of(h, ADS.natural_key, t1), ADS.columns)


def ads_expire_versions(spark: SparkSession, root: str, as_of: datetime, retain_hours: float = 720) -> DataFrame:
    flagged = history.expire_versions(ads_history(spark, root), ADS.natural_key, as_of, retain_hours)
    return flagged.where(~F.col("_expired")).drop("_expired")


# ------------------------------------------------------------ legacy CRM ---

def crm_extract(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "crm_extract")


def crm_incremental_extract(spark: SparkSession, root: str, since: datetime) -> DataFrame:
    return legacy.extract_incremental(crm_extract(spark, root), "last_updated_ts", since)


def crm_stage_normalize(spark: SparkSession, root: str) -> DataFrame:
    return legacy.normalize_stages(crm_extract(spark, root))


def crm_lead_rejects(spark: SparkSession, root: str) -> DataFrame:
    _, rejects = legacy.split_valid_leads(legacy.normalize_stages(crm_extract(spark, root)))
    return rejects.select("lead_id", "stage_code", "stage_change_ts", "last_updated_ts", "cdc_flag", "reject_reason")


def crm_apply_changes(spark: SparkSession, root: str) -> DataFrame:
    valid, _ = legacy.split_valid_leads(legacy.normalize_stages(crm_extract(spark, root)))
    return legacy.apply_changes(valid).select(*legacy.HISTORY_COLUMNS)


def crm_legacy_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Legacy stage history against silver CRM per day and stage, in one aggregation."""
    from marketlake.functions import utc_date

    legacy_side = crm_apply_changes(spark, root).select(
        F.lit(True).alias("_legacy"), "lead_id", "stage", "stage_change_ts", "deal_value_usd")
    new_side = layers.silver(spark, root, CRM).select(
        F.lit(False).alias("_legacy"), "lead_id", "stage", "stage_change_ts", "deal_value_usd")
    both = legacy_side.unionByName(new_side)
    out = both.groupBy(utc_date("stage_change_ts").alias("metric_date"), "stage").agg(
        F.count_distinct(F.when(F.col("_legacy"), F.col("lead_id"))).alias("legacy_leads"),
        F.count_distinct(F.when(~F.col("_legacy"), F.col("lead_id"))).alias("new_leads"),
        marts.money_sum(F.when(F.col("_legacy"), F.col("deal_value_usd"))).alias("legacy_value"),
        marts.money_sum(F.when(~F.col("_legacy"), F.col("deal_value_usd"))).alias("new_value"),
    )
    values_match = (
        (F.col("legacy_value").isNull() & F.col("new_value").isNull())
        | (F.abs(F.col("legacy_value") - F.col("new_value")) < F.lit(0.005))
    )
    matched = (F.col("legacy_leads") == F.col("new_leads")) & F.coalesce(values_match, F.lit(False))
    return out.withColumn("matched", matched)
