"""What visitors and leads do over time: site goals after email clicks, and weekly lead cohorts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.contracts import FUNNEL_STAGE_ORDER
from marketlake.functions import utc_date

WEEK_MICROS = 7 * 86_400_000_000
DAY_MICROS = 86_400_000_000


def email_to_site_conversion(email: DataFrame, web: DataFrame) -> DataFrame:
    """Per email campaign and day, the share of clicking visitors with a site goal in the next seven days.

    A goal counts when it is later than a click by at most 168 hours.  Each
    click looks up the next goal of its visitor in one window pass.  Visitors
    are split by week, and a goal also joins the week before its own, so a
    very active visitor is spread over tasks and no click is paired with
    every goal.
    """
    moment = F.unix_micros("event_ts")
    week = F.floor(moment / F.lit(WEEK_MICROS))
    clicks = email.where((F.col("event_type") == "click") & F.col("visitor_id").isNotNull()).select(
        "visitor_id", week.alias("_week"), moment.alias("_at"), F.lit(None).cast("long").alias("_goal"),
        utc_date("event_ts").alias("metric_date"), "email_campaign_id")
    goals = web.where((F.col("event_type") == "goal_completion") & F.col("visitor_id").isNotNull()).select(
        "visitor_id", F.explode(F.array(week, week - 1)).alias("_week"), moment.alias("_at"), moment.alias("_goal"),
        F.lit(None).cast("date").alias("metric_date"), F.lit(None).cast("string").alias("email_campaign_id"))
    later = Window.partitionBy("visitor_id", "_week").orderBy(-F.col("_at")).rangeBetween(Window.unboundedPreceding, -1)
    followed = clicks.unionByName(goals.distinct()).withColumn("_next", F.min("_goal").over(later)).where("_goal is null")
    converted = F.coalesce(F.col("_next") - F.col("_at") <= WEEK_MICROS, F.lit(False))
    visitors = followed.groupBy("metric_date", "email_campaign_id", "visitor_id").agg(F.max(converted).alias("_converted"))
    counts = visitors.groupBy("metric_date", "email_campaign_id").agg(
        F.count(F.lit(1)).alias("clicking_visitors"), F.count_if("_converted").alias("converted_visitors"))
    return counts.withColumn("conversion_rate", F.round(F.col("converted_visitors") / F.col("clicking_visitors"), 5))


def lead_cohort_funnel(crm: DataFrame) -> DataFrame:
    """Five rows per week of new leads: how many ever reach each stage, at what rate and after how many days.

    A lead starts at its first ``new`` entry; leads without one are left out,
    and so is what happened before.  The median is taken over counted
    distinct durations, so its state does not grow with the number of leads.
    """
    stages = sorted(FUNNEL_STAGE_ORDER, key=FUNNEL_STAGE_ORDER.get)
    at = F.unix_micros("stage_change_ts")
    start = F.min(F.when(F.col("stage") == "new", at)).over(Window.partitionBy("lead_id"))
    history = crm.where(F.col("stage").isin(stages)).select("lead_id", "stage", at.alias("_at"), start.alias("_start"))
    leads = history.where("_at >= _start").groupBy("lead_id", "_start").agg(
        F.array(*[F.min(F.when(F.col("stage") == s, F.col("_at") - F.col("_start"))) for s in stages]).alias("_waits"))
    week = F.trunc(utc_date(F.timestamp_micros("_start")), "week")
    waits = leads.select(week.alias("cohort_week"), F.posexplode("_waits").alias("_order", "_wait"))
    counted = waits.groupBy("cohort_week", "_order", "_wait").agg(F.count(F.lit(1)).alias("_n"))
    funnel = counted.groupBy("cohort_week", "_order").agg(
        F.coalesce(F.sum(F.when(F.col("_wait").isNotNull(), F.col("_n"))), F.lit(0)).alias("lead_count"),
        (F.percentile("_wait", 0.5, F.col("_n")) / DAY_MICROS).alias("median_days"))
    before = F.lag("lead_count").over(Window.partitionBy("cohort_week").orderBy("_order"))
    return funnel.select(
        "cohort_week", F.get(F.array(*[F.lit(s) for s in stages]), F.col("_order")).alias("stage"),
        F.col("_order").cast("long").alias("stage_order"), "lead_count",
        F.try_divide(F.col("lead_count").cast("double"), before.cast("double")).alias("conversion_rate"), "median_days")
