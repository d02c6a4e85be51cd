"""Gold marts: daily campaign ROI, lead funnel, channel attribution, email engagement.

Each mart groups by ``metric_date`` as well as its grain, so one pass can
build a single day or backfill a range.  Inputs are silver tables (one row
per natural key, enriched with ``campaign_name`` and ``channel_type``).

Money is summed as a decimal and returned as a double, so totals do not
depend on the order rows arrive in.  Metric definitions keep their business
meaning even where it surprises (see the function docs): revenue per
campaign is shown on every channel row of the ROI mart, the funnel counts
stage entries per day rather than cohorts, and email counts of zero are null.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.contracts import EMAIL_EVENT_TYPES, FUNNEL_STAGE_ORDER
from marketlake.functions import guarded_rate, utc_date
from marketlake.operators.enrich import broadcast_if_small

MONEY = "decimal(38,6)"


def money_sum(c: str | Column) -> Column:
    """Order-independent sum of a money column, null when every value is null."""
    col = F.col(c) if isinstance(c, str) else c
    return F.sum(col.cast(MONEY)).cast("double")


def _stage_order(stage: Column) -> Column:
    pairs = []
    for name, pos in FUNNEL_STAGE_ORDER.items():
        pairs += [F.lit(name), F.lit(pos).cast("long")]
    return F.try_element_at(F.create_map(*pairs), stage)


def won_revenue(crm: DataFrame) -> DataFrame:
    """Won revenue and deal count per day and campaign; a null campaign is its own group."""
    return (
        crm.where(F.col("stage") == "closed_won")
        .groupBy(utc_date("stage_change_ts").alias("metric_date"), "campaign_id")
        .agg(money_sum("deal_value_usd").alias("revenue_usd"), F.count(F.lit(1)).alias("deals_won"))
    )


def campaign_spend(ads: DataFrame) -> DataFrame:
    """Spend, impressions, clicks and conversions per day, campaign and channel.

    The aggregation combines rows map-side before its shuffle, so only one
    partial row per group and task crosses the network; the revenue join in
    :func:`campaign_roi` then sees one row per group.
    """
    return (
        ads.withColumn("metric_date", F.col("report_date"))
        .groupBy("metric_date", "campaign_id", "channel")
        .agg(
            F.max("campaign_name").alias("campaign_name"),
            F.max("channel_type").alias("channel_type"),
            money_sum("spend_usd").alias("spend_usd"),
            F.sum(F.col("impressions").cast("long")).alias("impressions"),
            F.sum(F.col("clicks").cast("long")).alias("clicks"),
            F.sum(F.col("conversions").cast("long")).alias("conversions"),
        )
    )


ROI_COLUMNS = [
    "campaign_id", "channel", "campaign_name", "channel_type", "spend_usd", "impressions", "clicks",
    "conversions", "revenue_usd", "deals_won", "roas", "cpa_usd", "ctr", "metric_date",
]


def campaign_roi(spend: DataFrame, won: DataFrame) -> DataFrame:
    """Return on ad spend, cost per acquisition and click-through per campaign, channel and day.

    Revenue is per campaign and is attached to every channel row, so a
    two-channel campaign shows it twice; never sum this mart's revenue across
    channels.  Without same-day revenue, ``revenue_usd`` is 0.0 and
    ``deals_won`` stays null.  ``roas`` is null for zero or null spend;
    ``cpa_usd`` divides by ad conversions floored at 1 (null counts as 1);
    ``ctr`` divides clicks by impressions floored at 1.
    """
    won = won.where(F.col("campaign_id").isNotNull())
    joined = spend.join(won, ["metric_date", "campaign_id"], "left")
    revenue = F.coalesce(F.col("revenue_usd"), F.lit(0.0))
    return joined.select(
        "campaign_id", "channel", "campaign_name", "channel_type", "spend_usd", "impressions", "clicks",
        "conversions",
        revenue.alias("revenue_usd"),
        "deals_won",
        F.round(F.try_divide(revenue, F.col("spend_usd")), 3).alias("roas"),
        guarded_rate("spend_usd", "conversions", 2).alias("cpa_usd"),
        guarded_rate("clicks", "impressions", 5).alias("ctr"),
        "metric_date",
    )


FUNNEL_COLUMNS = ["stage", "lead_count", "metric_date", "stage_order"]


def funnel_by_stage(crm: DataFrame, ordered: bool = True) -> DataFrame:
    """Distinct leads entering each funnel stage per day, with the stage's position.

    Stages match exactly; ``closed_lost``, unknown stages and stages without
    leads have no row.  This counts entries that day, not a cohort.
    """
    funnel = (
        crm.where(F.col("stage").isin(list(FUNNEL_STAGE_ORDER)))
        .groupBy(utc_date("stage_change_ts").alias("metric_date"), "stage")
        .agg(F.count_distinct("lead_id").alias("lead_count"))
        .select("stage", "lead_count", "metric_date", _stage_order(F.col("stage")).alias("stage_order"))
    )
    return funnel.orderBy("metric_date", "stage_order") if ordered else funnel


def funnel_conversion(funnel: DataFrame) -> DataFrame:
    """Five rows per funnel date with stage-to-stage conversion.

    Absent stages count 0.  The rate divides by the previous stage's count
    on the same date; it is null for the first stage or after an empty one
    and may exceed 1, because one day's entries are not a cohort.  Each date
    is folded into one row of five counts and unfolded again, so no join or
    window is needed.
    """
    stages = sorted(FUNNEL_STAGE_ORDER, key=FUNNEL_STAGE_ORDER.get)
    per_date = funnel.groupBy("metric_date").agg(
        F.array(*[F.coalesce(F.sum(F.when(F.col("stage") == s, F.col("lead_count"))), F.lit(0)).cast("long")
                  for s in stages]).alias("_counts")
    )
    names = F.array(*[F.lit(s) for s in stages])
    exploded = per_date.select("metric_date", "_counts", F.posexplode("_counts").alias("stage_order", "lead_count"))
    prev = F.when(F.col("stage_order") > 0, F.get(F.col("_counts"), F.col("stage_order") - 1))
    return exploded.select(
        "metric_date",
        F.get(names, F.col("stage_order")).alias("stage"),
        F.col("stage_order").cast("long").alias("stage_order"),
        "lead_count",
        F.try_divide(F.col("lead_count").cast("double"), F.nullif(prev, F.lit(0)).cast("double"))
        .alias("conversion_rate"),
    )


ATTRIBUTION_COLUMNS = ["channel_type", "visitors", "sessions", "goal_completions", "conversion_rate", "metric_date"]


def channel_attribution(web: DataFrame) -> DataFrame:
    """Visitors, sessions, goal completions and conversion per channel type and day.

    Channels are the dimension's ``channel_type`` (``unknown`` without a
    known campaign), not the raw ``utm_channel``.  Null sessions are not
    counted; the rate is goal events per session and may exceed 1.
    """
    return (
        web.groupBy(utc_date("event_ts").alias("metric_date"), "channel_type")
        .agg(
            F.count_distinct("visitor_id").alias("visitors"),
            F.count_distinct("session_id").alias("sessions"),
            F.count_if(F.col("event_type") == "goal_completion").alias("goal_completions"),
        )
        .withColumn("conversion_rate", guarded_rate("goal_completions", "sessions", 5))
        .select(*ATTRIBUTION_COLUMNS)
    )


def channel_spend(ads: DataFrame) -> DataFrame:
    """Ad spend, impressions and clicks per day and enriched channel type."""
    return ads.groupBy(F.col("report_date").alias("metric_date"), "channel_type").agg(
        money_sum("spend_usd").alias("spend_usd"),
        F.sum(F.col("impressions").cast("long")).alias("impressions"),
        F.sum(F.col("clicks").cast("long")).alias("clicks"),
    )


def channel_attribution_with_spend(attribution: DataFrame, spend: DataFrame) -> DataFrame:
    """Site channel performance beside ad spend for the same channel type and day."""
    return attribution.join(spend, ["metric_date", "channel_type"], "full_outer").select(
        "metric_date", "channel_type", "visitors", "sessions", "goal_completions", "conversion_rate",
        "spend_usd", "impressions", "clicks",
    )


EMAIL_COLUMNS = [
    "email_campaign_id", *EMAIL_EVENT_TYPES, "open_rate", "click_through_rate", "unsubscribe_rate",
    "metric_date",
]


def email_engagement(email: DataFrame) -> DataFrame:
    """Event counts per email campaign and day with open, click-through and unsubscribe rates.

    Event types match exactly and a count of zero is null, so a missing
    type gives a null rate.  Counts are events, not people; click-through
    is per open.
    """
    counts = [F.nullif(F.count_if(F.col("event_type") == t), F.lit(0)).alias(t) for t in EMAIL_EVENT_TYPES]
    return (
        email.groupBy(utc_date("event_ts").alias("metric_date"), "email_campaign_id")
        .agg(*counts)
        .withColumn("open_rate", guarded_rate("open", "send", 5))
        .withColumn("click_through_rate", guarded_rate("click", "open", 5))
        .withColumn("unsubscribe_rate", guarded_rate("unsubscribe", "send", 5))
        .select(*EMAIL_COLUMNS)
    )


FULL_FUNNEL_COLUMNS = [
    "metric_date", "campaign_id", "spend_usd", "clicks", "visitors", "goal_completions", "new_leads",
    "deals_won", "revenue_usd", "email_clicks",
]


def campaign_full_funnel(ads: DataFrame, web: DataFrame, crm: DataFrame, email: DataFrame) -> DataFrame:
    """One row per day and campaign across all four feeds.

    Each feed is aggregated by itself, so only one row per feed, day and
    campaign goes into the union that brings the feeds together.
    """
    def daily(df: DataFrame, date: Column, campaign: str, **measures: Column) -> DataFrame:
        return (
            df.where(F.col(campaign) != "")
            .groupBy(date.alias("metric_date"), F.col(campaign).alias("campaign_id"))
            .agg(*[measure.alias(name) for name, measure in measures.items()])
        )

    won = F.col("stage") == "closed_won"
    feeds = [
        daily(ads, F.col("report_date"), "campaign_id", spend_usd=money_sum("spend_usd"),
              clicks=F.sum(F.col("clicks").cast("long"))),
        daily(web, utc_date("event_ts"), "utm_campaign_id", visitors=F.count_distinct("visitor_id"),
              goal_completions=F.count_if(F.col("event_type") == "goal_completion")),
        daily(crm, utc_date("stage_change_ts"), "campaign_id",
              new_leads=F.count_distinct(F.when(F.col("stage") == "new", F.col("lead_id"))),
              deals_won=F.count_if(won), revenue_usd=money_sum(F.when(won, F.col("deal_value_usd")))),
        daily(email, utc_date("event_ts"), "linked_ad_campaign_id",
              email_clicks=F.count_if(F.col("event_type") == "click")),
    ]
    rows = reduce(lambda left, right: left.unionByName(right, allowMissingColumns=True), feeds)
    # Each measure comes from one feed, so its maximum is that feed's value.
    counts = ["visitors", "goal_completions", "new_leads", "deals_won", "email_clicks"]
    return (
        rows.groupBy("metric_date", "campaign_id")
        .agg(*[F.max(c).alias(c) for c in FULL_FUNNEL_COLUMNS[2:]])
        .fillna(0, counts)
        .select(*FULL_FUNNEL_COLUMNS)
    )


def mart_drift(stored: DataFrame, current: DataFrame, keys: list[str]) -> DataFrame:
    """Per ``metric_date``, the rows of a stored mart and of its recomputation, and whether they differ.

    ``keys`` identify a row within its date.  Nulls equal nulls and doubles
    may differ by one part in a billion.
    """
    keys = ["metric_date", *keys]
    values = [f for f in current.schema.fields if f.name not in keys]
    row = F.struct(*[f.name for f in values])
    both = stored.select(*keys, row.alias("_old"), F.lit(None).cast(current.select(row).schema[0].dataType).alias("_new")).unionByName(
        current.select(*keys, F.lit(None).cast(current.select(row).schema[0].dataType).alias("_old"), row.alias("_new")))
    rows = both.groupBy(*keys).agg(
        F.count("_old").alias("_stored"), F.count("_new").alias("_current"), F.max("_old").alias("_old"), F.max("_new").alias("_new"))
    same = F.col("_stored") == F.col("_current")
    for field in values:
        old, new = F.col(f"_old.{field.name}"), F.col(f"_new.{field.name}")
        equal = old.eqNullSafe(new)
        if field.dataType.typeName() == "double":
            equal = equal | F.coalesce(F.abs(old - new) <= F.greatest(F.abs(old), F.abs(new)) * 1e-9, F.lit(False))
        same = same & equal
    return rows.groupBy("metric_date").agg(
        F.sum("_stored").alias("stored_rows"), F.sum("_current").alias("current_rows"), F.max(~same).alias("stale"))


HLL_LG_K = 12
FEW = 150
"""Up to this estimate a sketch still lists its values' hashes, so it only errs when two of them collide."""


def approx_distinct(c: str | Column, lg_k: int = HLL_LG_K) -> Column:
    """Mergeable HyperLogLog estimate of the distinct count.

    The sketches are built map-side and merged, so no per-value shuffle is
    needed.  Among many groups of some 100 values, a few lose a value to a
    hash collision.  Three sketches with different salts do not lose it
    together, so small counts take the greatest of the three.
    """
    col = (F.col(c) if isinstance(c, str) else c).cast("string")
    # The salt also makes an empty id a value like any other; sketches leave out empty strings.
    counts = [F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit(salt), col), lg_k)) for salt in "abc"]
    most = F.greatest(*counts)
    return F.when(most < FEW, most).otherwise(counts[0]).cast("long")


def channel_visitors_approx(web: DataFrame) -> DataFrame:
    """Approximate daily distinct visitors and sessions per channel type."""
    return web.groupBy(utc_date("event_ts").alias("metric_date"), "channel_type").agg(
        approx_distinct("visitor_id").alias("visitors_approx"),
        approx_distinct("session_id").alias("sessions_approx"),
    )


def campaign_reach_approx(web: DataFrame) -> DataFrame:
    """Events and approximate distinct visitors per campaign over the whole period."""
    return (
        web.where(F.col("utm_campaign_id").isNotNull())
        .groupBy("utm_campaign_id")
        .agg(F.count(F.lit(1)).alias("events"), approx_distinct("visitor_id").alias("reach_approx"))
    )


PACING_COLUMNS = [
    "metric_date", "campaign_id", "spend_usd", "cumulative_spend_usd", "budget_usd", "budget_used",
    "over_budget",
]


def budget_pacing(ads: DataFrame, dimension: DataFrame) -> DataFrame:
    """Daily and cumulative ad spend of each campaign against its budget.

    Spend is summed over channels per campaign and day first, so the
    running total runs over one row per campaign and day (a campaign's
    window holds its days, however many ad rows it has).  ``budget_used``
    is the cumulative spend over the budget, rounded to 5 places and null
    without a positive budget; ``over_budget`` is null without a budget.
    The dimension is reduced to one budget per campaign (the greatest,
    should a key repeat) and broadcast after a size check.
    """
    daily = ads.groupBy(F.col("report_date").alias("metric_date"), "campaign_id").agg(
        F.sum(F.col("spend_usd").cast(MONEY)).alias("_spend"))
    running = Window.partitionBy("campaign_id").orderBy("metric_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    budgets = dimension.groupBy(F.col("campaign_id").alias("_cid")).agg(F.max("budget_usd").alias("budget_usd"))
    cumulative = F.sum("_spend").over(running)
    with_total = daily.withColumn("_cumulative", cumulative)
    joined = with_total.join(broadcast_if_small(budgets), F.col("campaign_id") == F.col("_cid"), "left")
    return joined.select(
        "metric_date", "campaign_id",
        F.col("_spend").cast("double").alias("spend_usd"),
        F.col("_cumulative").cast("double").alias("cumulative_spend_usd"),
        "budget_usd",
        F.round(F.try_divide(F.col("_cumulative").cast("double"),
                             F.when(F.col("budget_usd") > 0, F.col("budget_usd"))), 5).alias("budget_used"),
        (F.col("_cumulative").cast("double") > F.col("budget_usd")).alias("over_budget"),
    )

