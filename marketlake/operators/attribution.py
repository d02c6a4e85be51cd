"""Credit site goals to the campaigns that a visitor came through before."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.operators.enrich import UNATTRIBUTED

DAY_MICROS = 86_400_000_000
HISTORY_MICROS = 7 * DAY_MICROS
"""A goal looks back 168 hours."""


def _histories(web: DataFrame) -> DataFrame:
    """The goals and touches of each visitor and period with a goal, in one task: ``_goal``, ``campaign`` or both.

    The only shuffle of single events; all that follows works within a visitor's period.
    """
    moment = F.unix_micros("event_ts")
    period = F.floor(moment / HISTORY_MICROS)
    goal, campaign = F.coalesce(F.col("event_type") == "goal_completion", F.lit(False)), F.when(F.col("utm_campaign_id") != "", F.col("utm_campaign_id"))
    events = web.where(F.col("visitor_id").isNotNull()).select(
        "visitor_id", period.alias("_own"), moment.alias("_at"), "event_id", goal.alias("_goal"), campaign.alias("campaign")).where("_goal or campaign is not null")
    # A touch also goes to the period after its own, where goals may look back to it.
    periods = F.when(F.col("campaign").isNull(), F.array("_own")).otherwise(F.array("_own", F.col("_own") + 1))
    rows = events.withColumn("_period", F.explode(periods)).select(
        "visitor_id", "_period", "_at", "event_id", (F.col("_goal") & (F.col("_own") == F.col("_period"))).alias("_goal"), "campaign")
    group = Window.partitionBy("visitor_id", "_period")
    return rows.repartition("visitor_id", "_period").withColumn("_any", F.max("_goal").over(group)).where("_any").drop("_any")


def _ends_credit(history: DataFrame) -> DataFrame:
    """``metric_date, campaign_id, first_touch, last_touch``: goals by the campaign of their first and last touch.

    Each goal stands at its own time, where the last touch up to it counts,
    and at the start of its 168 hours, where the first touch from then on does.
    """
    starts = F.when(F.col("_goal"), F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))
    points = history.withColumn("_start", F.explode(starts)).withColumns({
        "_when": F.col("_at") - F.when(F.col("_start"), HISTORY_MICROS).otherwise(0),
        "_touch": F.when(F.col("campaign").isNotNull() & ~F.col("_start"), F.struct("_at", "event_id", "campaign"))})
    # Touches at the very time of a point count for it, whatever their ids.
    passed = lambda order: Window.partitionBy("visitor_id", "_period").orderBy(order).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = points.withColumn("_last", F.max("_touch").over(passed(F.col("_when")))).withColumn("_first", F.min("_touch").over(passed(F.desc("_when"))))
    first = F.when(F.col("_first._at") <= F.col("_at"), F.col("_first.campaign"))
    last = F.when(F.col("_last._at") >= F.col("_at") - HISTORY_MICROS, F.col("_last.campaign"))
    campaign = F.coalesce(F.when(F.col("_start"), first).otherwise(last), F.lit(UNATTRIBUTED))
    date = F.date_from_unix_date(F.floor(F.col("_at") / DAY_MICROS).cast("int"))
    return found.where("_goal").groupBy(date.alias("metric_date"), campaign.alias("campaign_id")).agg(
        F.count_if("_start").alias("first_touch"), F.count_if(~F.col("_start")).alias("last_touch"))


def _shared_credit(history: DataFrame) -> DataFrame:
    """``metric_date, campaign_id, shared_credit``: one goal's credit in equal parts to its campaigns.

    A touch covers the time until its campaign's next touch, 168 hours at
    most, so at any time each campaign is covered once.  On a visitor's day,
    a running count of open covers gives each goal its number of campaigns
    and so its part, and a running sum of these parts grows over a cover by
    exactly the credit it earns.  No goal is paired with its campaigns.
    """
    following = F.lead("_at").over(Window.partitionBy("visitor_id", "_period", "campaign").orderBy("_at", "event_id"))
    first, last = F.col("_period") * HISTORY_MICROS, (F.col("_period") + 1) * HISTORY_MICROS - 1
    covers = history.withColumn("_next", following).withColumns({
        "_start": F.greatest("_at", first), "_stop": F.least(F.coalesce(F.col("_next") - 1, last), F.col("_at") + HISTORY_MICROS, last)})
    covers = covers.withColumn("_cover", F.col("campaign").isNotNull() & (F.col("_start") <= F.col("_stop"))).where("_cover or _goal")
    day = lambda at: F.floor(F.col(at) / DAY_MICROS)
    days = F.when(F.col("_cover"), F.sequence(day("_start"), day("_stop"))).otherwise(F.array(day("_at")))
    parts = covers.withColumn("_day", F.explode(days))
    # On one microsecond covers open (0), goals happen (1), covers close (2).
    edge = lambda at, order, change: F.struct(at.alias("at"), F.lit(order).alias("kind"), F.lit(change).alias("change"))
    edges = F.array(
        F.when(F.col("_cover"), edge(F.greatest("_start", F.col("_day") * DAY_MICROS), 0, 1)),
        F.when(F.col("_goal") & (day("_at") == F.col("_day")), edge(F.col("_at"), 1, 0)),
        F.when(F.col("_cover"), edge(F.least("_stop", (F.col("_day") + 1) * DAY_MICROS - 1), 2, -1)))
    so_far = Window.partitionBy("visitor_id", "_period", "_day").orderBy("_edge.at", "_edge.kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = parts.select("visitor_id", "_period", "_day", "campaign", F.explode(edges).alias("_edge")).where("_edge is not null").withColumn("_open", F.sum("_edge.change").over(so_far))
    # Decimals add up to the same sum in any order.
    part = F.when(F.col("_edge.kind") == 1, F.expr("cast(cast(1 as decimal(28, 18)) / cast(greatest(_open, 1) as decimal(9, 0)) as decimal(28, 18))"))
    summed = counted.withColumn("_part", part).withColumn("_credit", F.coalesce(F.sum("_part").over(so_far), F.lit(0))).withColumn("_goals", F.count("_part").over(so_far))
    # A goal without covers earns for no campaign; what covers earn is their end less their start.
    alone = (F.col("_edge.kind") == 1) & (F.col("_open") == 0)
    sign = lambda c: F.when(alone, F.lit(1)).when(F.col("_edge.change") < 0, F.col(c)).otherwise(-F.col(c))
    earned = summed.where(alone | (F.col("_edge.kind") != 1)).groupBy(
        F.date_from_unix_date(F.col("_day").cast("int")).alias("metric_date"), F.when(alone, UNATTRIBUTED).otherwise(F.col("campaign")).alias("campaign_id"),
    ).agg(*[F.sum(sign(c)).alias(c) for c in ("_credit", "_goals")])
    return earned.where("_goals > 0").select("metric_date", "campaign_id", F.col("_credit").cast("double").alias("shared_credit"))


def touch_attribution(web: DataFrame, ads: DataFrame) -> DataFrame:
    """Goals per date and campaign by first touch, last touch and shared credit, beside the ad platforms' conversions.

    A goal's touches are its visitor's events with a campaign in the 168 hours
    up to it, itself included.  A goal without touches counts for
    ``unattributed``.  Each credit column sums to the date's number of goals.

    A visitor's history is cut into periods of 168 hours, and a touch also
    goes to the period after its own, so even a very active visitor is spread
    over tasks.  ``web`` may be read twice; pass a stored table.
    """
    history = _histories(web)
    claimed = ads.groupBy(F.col("report_date").alias("metric_date"), "campaign_id").agg(F.sum(F.col("conversions").cast("long")).alias("ad_conversions"))
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [_ends_credit(history), _shared_credit(history), claimed])
    return rows.groupBy("metric_date", "campaign_id").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast(kind).alias(c) for c, kind in (("first_touch", "long"), ("last_touch", "long"), ("shared_credit", "double"))],
        F.sum("ad_conversions").alias("ad_conversions"))
