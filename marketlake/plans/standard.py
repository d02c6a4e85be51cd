"""Standard runs of every report and job over a folder of landed tables.

Each function takes ``(spark, root)``, where ``root`` holds the landed
tables as ``<name>.parquet``, and returns a DataFrame.  Where a report takes
a parameter, the run derives it from the data (see
:mod:`marketlake.plans.defaults`) and covers the whole tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.contracts import ADS, CRM, EMAIL, WEB, FeedContract
from marketlake.operators import attribution, journeys
from marketlake.operators.dimension import dimension_history
from marketlake.plans import defaults, erasure, jobs, layers, legacy_crm, reports, rollout
from marketlake.session import new_workspace
from marketlake.sinks import tables
from marketlake.sources.landed import read_table

# Salt for the standard pseudonymized extract.  Deployments pass their own
# secret salt to reports.web_visitor_pseudonymize.
DEFAULT_SALT = "marketlake-extract-salt"


def _stored_bronze(spark: SparkSession, root: str, feed: str) -> DataFrame:
    """Load every landing day into a fresh lake, with quarantine, metrics and alerts, and read bronze back."""
    wh = _warehouse(spark, f"bronze-{feed}")
    jobs.run_bronze(spark, root, wh, feed)
    return jobs.read_bronze(spark, wh, feed)


def _stored_silver(spark: SparkSession, root: str, feed: FeedContract) -> DataFrame:
    """Load every landing day through bronze into silver in a fresh lake and read silver back."""
    wh = _loaded_lake(spark, root, f"silver-{feed.name}", [feed])
    return jobs.read_silver(spark, wh, feed.name)


def _stored_mart(rows: DataFrame, name: str) -> DataFrame:
    """Write a mart partitioned by ``metric_date`` and read it back."""
    path = _warehouse(rows.sparkSession, f"mart-{name}").mart(name)
    rows.write.partitionBy("metric_date").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path).select(rows.columns)


def bronze_ads(spark: SparkSession, root: str) -> DataFrame:
    """Bronze ad rows of every landing day."""
    return _stored_bronze(spark, root, ADS.name)


def bronze_web(spark: SparkSession, root: str) -> DataFrame:
    """Bronze web rows of every landing day."""
    return _stored_bronze(spark, root, WEB.name)


def bronze_crm(spark: SparkSession, root: str) -> DataFrame:
    """Bronze CRM rows of every landing day."""
    return _stored_bronze(spark, root, CRM.name)


def bronze_email(spark: SparkSession, root: str) -> DataFrame:
    """Bronze email rows of every landing day."""
    return _stored_bronze(spark, root, EMAIL.name)


def email_csv_parse(spark: SparkSession, root: str) -> DataFrame:
    """Typed rows of every well-formed data line of every accepted email CSV file."""
    return reports.email_rows(spark, root)


def email_malformed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Email data lines that cannot be loaded (refused header, wrong field count, bad time), with the reason."""
    return reports.email_malformed(spark, root)


def email_header_check(spark: SparkSession, root: str) -> DataFrame:
    """Each landed email file's header checked against the registered column order: accepted or refused."""
    return reports.email_headers(spark, root)


def required_field_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Records of all four feeds quarantined for a missing required field, with the missing columns."""
    return reports.required_field_quarantine(spark, root)


def feed_run_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Bronze run accounting per feed and landing day: records in, clean, quarantined, malformed."""
    return reports.feed_run_metrics(spark, root)


def quarantine_ratio_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Feed loads whose quarantined share of input rows is above 2%."""
    return reports.quarantine_ratio_alerts(spark, root)


def touched_business_dates(spark: SparkSession, root: str) -> DataFrame:
    """Per feed and landing day, the business dates its clean records fall on and how late they are."""
    return reports.touched_business_dates(spark, root)


def feed_load_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Per feed and landing day: every landed record counted as malformed, quarantined, superseded or kept."""
    return reports.feed_load_reconcile(spark, root)


def ads_dedupe_latest(spark: SparkSession, root: str) -> DataFrame:
    """The newest delivery of each ad performance key over all landing days."""
    return reports.dedupe_latest(spark, root, ADS.name)


def web_dedupe_latest(spark: SparkSession, root: str) -> DataFrame:
    """The newest delivery of each web event over all landing files."""
    return reports.dedupe_latest(spark, root, WEB.name)


def silver_ads(spark: SparkSession, root: str) -> DataFrame:
    """The silver ad table after loading every landing day."""
    return _stored_silver(spark, root, ADS)


def silver_web(spark: SparkSession, root: str) -> DataFrame:
    """The silver web event table after loading every landing day."""
    return _stored_silver(spark, root, WEB)


def silver_crm(spark: SparkSession, root: str) -> DataFrame:
    """The silver lead stage history after loading every landing day."""
    return _stored_silver(spark, root, CRM)


def silver_email(spark: SparkSession, root: str) -> DataFrame:
    """The silver email engagement table after loading every landing day."""
    return _stored_silver(spark, root, EMAIL)


def web_campaign_enrich(spark: SparkSession, root: str) -> DataFrame:
    """Every clean web event with its campaign name and channel type (defaults without a known campaign)."""
    return reports.web_campaign_enrich(spark, root)


def campaign_dim_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The campaign dimension with every type 1 change applied: the latest change wins."""
    wh = _warehouse(spark, "campaigns")
    tables.overwrite(layers.campaigns(spark, root), wh.campaigns, log=wh.write_log, table="silver.campaigns")
    jobs.update_campaigns(spark, wh, read_table(spark, root, "campaign_changes"))
    return jobs.read_campaigns(spark, wh)


def campaign_dim_history(spark: SparkSession, root: str) -> DataFrame:
    """The campaigns' attributes with the dates on which they held."""
    return dimension_history(layers.campaigns(spark, root), read_table(spark, root, "campaign_changes"))


def email_to_site_conversion(spark: SparkSession, root: str) -> DataFrame:
    """Per email campaign and day, the share of clicking visitors who reach a site goal within seven days."""
    return journeys.email_to_site_conversion(layers.silver(spark, root, EMAIL), layers.silver(spark, root, WEB))


def lead_cohort_funnel(spark: SparkSession, root: str) -> DataFrame:
    """How far the leads of each week get through the funnel, and how fast."""
    return journeys.lead_cohort_funnel(layers.silver(spark, root, CRM))


def campaign_touch_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Goals credited to the campaigns their visitors came through, beside the ad platforms' own conversions."""
    events = new_workspace(spark, "touch-events")
    web = layers.silver(spark, root, WEB).select("visitor_id", "event_id", "event_ts", "event_type", "utm_campaign_id")
    web.where("event_type = 'goal_completion' or utm_campaign_id <> ''").write.parquet(events)
    return attribution.touch_attribution(spark.read.schema(web.schema).parquet(events), layers.silver(spark, root, ADS))


def web_visitor_pseudonymize(spark: SparkSession, root: str) -> DataFrame:
    """Row-level web extract with visitor and session ids replaced by salted SHA-256 hashes."""
    return reports.web_visitor_pseudonymize(spark, root, DEFAULT_SALT)


def won_revenue_daily(spark: SparkSession, root: str) -> DataFrame:
    """Won deal revenue and count per campaign and day."""
    return reports.won_revenue_daily(spark, root)


def campaign_spend_daily(spark: SparkSession, root: str) -> DataFrame:
    """Ad spend, impressions, clicks and conversions per campaign, channel and day."""
    return reports.campaign_spend_daily(spark, root)


def campaign_roi_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily return on ad spend, cost per acquisition and click-through per campaign and channel."""
    return _stored_mart(reports.campaign_roi_daily(spark, root), "campaign_roi_daily")


def funnel_by_stage_daily(spark: SparkSession, root: str) -> DataFrame:
    """Distinct leads entering each funnel stage per day, with the stage's position."""
    mart = _stored_mart(reports.funnel_by_stage_daily(spark, root), "funnel_conversion_by_stage")
    return mart.orderBy("metric_date", "stage_order")


def funnel_stage_conversion(spark: SparkSession, root: str) -> DataFrame:
    """Stage-to-stage conversion of the daily funnel, empty stages filled with zero."""
    return reports.funnel_stage_conversion(spark, root)


def channel_attribution_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily visitors, sessions, goal completions and conversion rate per channel type."""
    return _stored_mart(reports.channel_attribution_daily(spark, root), "attribution_channel_performance")


def channel_attribution_with_spend(spark: SparkSession, root: str) -> DataFrame:
    """Channel performance on the site beside ad spend for the same channel type and day."""
    return reports.channel_attribution_with_spend(spark, root)


def email_engagement_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily counts of email sends, opens, clicks, unsubscribes and bounces with the derived rates."""
    return _stored_mart(reports.email_engagement_daily(spark, root), "email_engagement_summary")


def campaign_full_funnel(spark: SparkSession, root: str) -> DataFrame:
    """One row per campaign and day across ad spend, site visits, leads, won revenue and email clicks."""
    return reports.campaign_full_funnel(spark, root)


def campaign_budget_pacing(spark: SparkSession, root: str) -> DataFrame:
    """Daily and cumulative ad spend per campaign against its budget, with an over-budget flag."""
    return reports.campaign_budget_pacing(spark, root)


def web_visitors_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate daily visitors and sessions per channel type (mergeable sketches)."""
    return reports.web_visitors_approx(spark, root)


def campaign_reach_approx(spark: SparkSession, root: str) -> DataFrame:
    """Events and approximate distinct visitors per campaign over the whole period."""
    return reports.campaign_reach_approx(spark, root)


def ad_spend_range_flags(spark: SparkSession, root: str) -> DataFrame:
    """Clean ad records whose spend lies outside 0 to 1,000,000, flagged and kept."""
    return reports.ad_spend_range_flags(spark, root)


def crm_stage_value_flags(spark: SparkSession, root: str) -> DataFrame:
    """Clean CRM records with a stage outside the six known stages."""
    return reports.crm_stage_value_flags(spark, root)


def email_event_type_flags(spark: SparkSession, root: str) -> DataFrame:
    """Clean email rows with an event type outside the five known types."""
    return reports.email_event_type_flags(spark, root)


def crm_campaign_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Campaign ids used by clean CRM records but missing from the dimension, with their usage."""
    return reports.crm_campaign_orphans(spark, root)


def web_freshness_alert(spark: SparkSession, root: str) -> DataFrame:
    """Freshness of the web feed as of its latest landing."""
    return reports.web_freshness_alert(spark, root, defaults.last_landing(spark, root, WEB.landed_table))


def feed_rule_report(spark: SparkSession, root: str) -> DataFrame:
    """Violations per catalog rule and feed, zero counts included."""
    return reports.feed_rule_report(spark, root)


def ads_snapshot_as_of(spark: SparkSession, root: str) -> DataFrame:
    """The silver ad table as it stood halfway through the landing history."""
    first, last = defaults.landing_span(spark, root, ADS.landed_table)
    return reports.ads_snapshot_as_of(spark, root, defaults.midpoint(first, last))


def ads_snapshot_diff(spark: SparkSession, root: str) -> DataFrame:
    """Ad rows inserted or changed between the halfway point and the latest landing."""
    first, last = defaults.landing_span(spark, root, ADS.landed_table)
    return reports.ads_snapshot_diff(spark, root, defaults.midpoint(first, last), last)


def ads_expire_versions(spark: SparkSession, root: str) -> DataFrame:
    """Ad versions kept by a 720-hour retention as of the latest landing."""
    return reports.ads_expire_versions(spark, root, defaults.last_landing(spark, root, ADS.landed_table))


def crm_incremental_extract(spark: SparkSession, root: str) -> DataFrame:
    """Legacy CRM rows updated in the last 30 days of the extract."""
    return reports.crm_incremental_extract(spark, root, defaults.crm_cutoff(spark, root))


def crm_stage_normalize(spark: SparkSession, root: str) -> DataFrame:
    """Legacy CRM rows with stage codes mapped to stage names and notes trimmed."""
    return reports.crm_stage_normalize(spark, root)


def crm_lead_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Legacy CRM rows without a lead id or with an unknown stage code, with the reason."""
    return reports.crm_lead_rejects(spark, root)


def crm_apply_changes(spark: SparkSession, root: str) -> DataFrame:
    """The legacy stage history after applying every insert and update: one row per lead, stage and time."""
    return reports.crm_apply_changes(spark, root)


def crm_legacy_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Legacy stage history against silver CRM per day and stage."""
    return reports.crm_legacy_reconcile(spark, root)


# ------------------------------------------------------------------ jobs ---
#
# The runs below persist tables.  Each builds a fresh warehouse under the
# shared checkpoint root (``spark.checkpoint.dir``), runs the job over the
# whole landed tables and returns what the job reports, read back from
# storage.

def _warehouse(spark: SparkSession, purpose: str) -> jobs.Warehouse:
    return jobs.Warehouse(new_workspace(spark, purpose))


def _loaded_lake(spark: SparkSession, root: str, purpose: str, feeds=None) -> jobs.Warehouse:
    """A warehouse with every landing day of the feeds loaded into bronze and silver."""
    wh = _warehouse(spark, purpose)
    jobs.backfill(spark, root, wh, feeds)
    return wh


def _with_marts(spark: SparkSession, root: str, purpose: str) -> tuple[jobs.Warehouse, tuple]:
    """A loaded warehouse whose marts cover every business date in silver."""
    wh = _loaded_lake(spark, root, purpose)
    span = jobs.business_span(spark, wh)
    if span is not None:
        jobs.gold_refresh(spark, wh, *span)
    return wh, span


def gold_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the four marts over the whole business period held in silver."""
    wh = _loaded_lake(spark, root, "gold-refresh")
    span = jobs.business_span(spark, wh)
    if span is None:
        return jobs.mart_row_counts(spark, wh, [])
    return jobs.gold_refresh(spark, wh, *span)


def late_data_mart_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Refresh the marts for the business dates reached by the busiest landing day."""
    wh, _ = _with_marts(spark, root, "late-refresh")
    return jobs.late_data_refresh(spark, root, wh, defaults.busiest_landing_day(spark, root))


def mart_refresh_drift(spark: SparkSession, root: str) -> DataFrame:
    """Marts built up to the busiest landing day, compared with silver after all later days."""
    wh = _warehouse(spark, "mart-drift")
    day, dim = defaults.busiest_landing_day(spark, root), layers.campaigns(spark, root)

    def load(feed: FeedContract) -> tuple[str, list]:
        days = jobs.run_bronze(spark, root, wh, feed.name).days
        jobs.run_silver(spark, wh, feed.name, [d for d in days if d <= day], dim)
        return feed.name, [d for d in days if d > day]

    later = jobs.in_parallel(load, [ADS, WEB, CRM, EMAIL])
    if span := jobs.business_span(spark, wh):
        jobs.gold_refresh(spark, wh, *span)
    jobs.in_parallel(lambda rest: rest[1] and jobs.run_silver(spark, wh, *rest, dim), later)
    return jobs.mart_drift(spark, wh)


def daily_feed_run(spark: SparkSession, root: str) -> DataFrame:
    """The daily run of every active feed for the busiest landing day."""
    wh = _warehouse(spark, "daily-run")
    return jobs.run_daily(spark, root, wh, defaults.busiest_landing_day(spark, root))


def silver_day_replay(spark: SparkSession, root: str) -> DataFrame:
    """Replay the first landing day of the ad feed into a fully loaded silver table."""
    wh = _loaded_lake(spark, root, "day-replay", [ADS])
    return jobs.replay_day(spark, root, wh, ADS.name, defaults.earliest_landing_day(spark, root, ADS.landed_table))


# Rows per file for the standard compaction run.  Production runs pass a
# size that yields files of a few hundred megabytes.
COMPACT_ROWS_PER_FILE = 1000


def web_compact(spark: SparkSession, root: str) -> DataFrame:
    """Compact bronze web into files of at most ``COMPACT_ROWS_PER_FILE`` rows."""
    wh = _warehouse(spark, "web-compact")
    jobs.run_bronze(spark, root, wh, WEB.name)
    return jobs.compact_table(spark, wh, WEB.name, COMPACT_ROWS_PER_FILE)


def weekly_table_upkeep(spark: SparkSession, root: str) -> DataFrame:
    """Weekly upkeep of a fully loaded lake as of the latest landing."""
    wh, _ = _with_marts(spark, root, "upkeep")
    return jobs.weekly_upkeep(spark, wh, defaults.last_landing(spark, root))


def table_history_export(spark: SparkSession, root: str) -> DataFrame:
    """The recent-write export of a fully loaded lake, dated by the latest landing."""
    wh, _ = _with_marts(spark, root, "history-export")
    return jobs.export_history(spark, wh, defaults.last_landing(spark, root).date())


def audit_trail_append(spark: SparkSession, root: str) -> DataFrame:
    """The audit trail left by loading every feed and building the marts."""
    wh, _ = _with_marts(spark, root, "audit-trail")
    return jobs.read_audit(spark, wh)


def campaign_change_rollout(spark: SparkSession, root: str) -> DataFrame:
    """Apply every campaign change to a loaded lake and relabel its silver rows and marts."""
    wh = _loaded_lake(spark, root, "change-rollout")
    tables.overwrite(layers.campaigns(spark, root), wh.campaigns, log=wh.write_log, table="silver.campaigns")
    return rollout.roll_out_changes(spark, wh, read_table(spark, root, "campaign_changes"))


def visitor_erasure(spark: SparkSession, root: str) -> DataFrame:
    """Erase the visitors who unsubscribed from an email campaign from a loaded lake."""
    wh = _loaded_lake(spark, root, "visitor-erasure", [WEB, EMAIL])
    left = jobs.read_bronze(spark, wh, EMAIL.name).where("event_type = 'unsubscribe'").select("visitor_id")
    return erasure.erase_visitors(spark, wh, left)


def crm_legacy_load(spark: SparkSession, root: str) -> DataFrame:
    """The legacy CRM load at the standard cutoff, over a target holding every earlier change."""
    wh = _warehouse(spark, "legacy-load")
    extract = reports.crm_extract(spark, root)
    since = defaults.crm_cutoff(spark, root)
    legacy_crm.run_legacy_load(spark, extract, wh, since=None, until=since)
    legacy_crm.run_legacy_load(spark, extract, wh, since=since)
    return legacy_crm.legacy_history(spark, wh, layers.campaigns(spark, root))


def crm_extract_to_bronze(spark: SparkSession, root: str) -> DataFrame:
    """Copy the legacy rows changed since the standard cutoff into bronze, loaded on the latest update's day."""
    wh = _warehouse(spark, "legacy-bronze")
    since = defaults.crm_cutoff(spark, root)
    day = defaults.crm_latest_update(spark, root).date()
    return legacy_crm.run_extract_to_bronze(spark, reports.crm_extract(spark, root), wh, since, day)


def landing_copy(spark: SparkSession, root: str) -> DataFrame:
    """Copy every feed's records into a fresh landing folder and count what landed."""
    target = new_workspace(spark, "landing")
    return jobs.land_feeds(spark, root, target)
