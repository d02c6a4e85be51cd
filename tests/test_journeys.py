"""Journeys, dimension history and mart drift on small made-up rows with results worked out by hand."""

from __future__ import annotations

import datetime as dt

from marketlake.operators.dimension import dimension_history
from marketlake.operators.journeys import email_to_site_conversion, lead_cohort_funnel
from marketlake.operators.marts import mart_drift
from marketlake.plans import jobs
from marketlake.session import new_workspace

DAY = dt.date(2026, 3, 2)  # a Monday
NOON = dt.datetime(2026, 3, 2, 12)
HOUR = dt.timedelta(hours=1)


def test_goals_count_after_a_click_and_within_seven_days(spark):
    email = spark.createDataFrame(
        [("E1", v, "click", NOON) for v in ("late", "edge", "same", "none", "before")]
        + [("E1", "same", "click", NOON - HOUR), ("E1", None, "click", NOON), ("E2", "edge", "open", NOON), ("E2", "late", "click", NOON + HOUR)],
        "email_campaign_id string, visitor_id string, event_type string, event_ts timestamp")
    web = spark.createDataFrame(
        [("late", NOON + 169 * HOUR), ("edge", NOON + 168 * HOUR), ("same", NOON), ("before", NOON - HOUR)],
        "visitor_id string, event_ts timestamp").selectExpr("*", "'goal_completion' as event_type")
    rows = {r["email_campaign_id"]: tuple(r)[2:] for r in email_to_site_conversion(email, web).collect()}
    assert rows == {"E1": (5, 2, 0.4), "E2": (1, 1, 1.0)}


def test_lead_cohorts_skip_earlier_stages_and_fill_empty_ones(spark):
    day = 24 * HOUR
    crm = spark.createDataFrame([
        ("a", "new", NOON), ("a", "new", NOON + day), ("a", "mql", NOON + day), ("a", "sql", NOON - day),
        ("b", "new", NOON + 6 * day), ("b", "mql", NOON + 8 * day), ("b", "closed_won", NOON + 9 * day),
        ("c", "mql", NOON), ("a", "nurture", NOON + day),
    ], "lead_id string, stage string, stage_change_ts timestamp")
    rows = sorted(map(tuple, lead_cohort_funnel(crm).collect()), key=lambda r: r[2])
    assert rows == [
        (DAY, "new", 0, 2, None, 0.0), (DAY, "mql", 1, 2, 1.0, 1.5), (DAY, "sql", 2, 0, 0.0, None),
        (DAY, "opportunity", 3, 0, None, None), (DAY, "closed_won", 4, 1, None, 3.0),
    ]


def _campaigns(spark):
    dim = spark.createDataFrame([("A", "old", "direct", 1.0, "s", None), ("B", "still", None, 2.0, "s", "e")], jobs.CAMPAIGN_SCHEMA)
    changes = [("A", "noon", "direct", 1.0, "s", None, NOON), ("A", "night", None, 3.0, "s", None, NOON + 11 * HOUR),
               ("A", "next", "referral", 3.0, "s", None, NOON + 12 * HOUR), ("C", "fresh", None, 4.0, "s", None, NOON)]
    return dim, spark.createDataFrame(changes, "campaign_id string, campaign_name string, channel_type string, budget_usd double, "
                                               "start_date string, end_date string, changed_at timestamp")


def test_dimension_history_keeps_the_last_state_of_each_date(spark):
    rows = {tuple(r)[:4] for r in dimension_history(*_campaigns(spark)).collect()}
    after = DAY + dt.timedelta(days=1)
    assert rows == {("A", None, DAY - dt.timedelta(days=1), "old"), ("A", DAY, DAY, "night"), ("A", after, None, "next"),
                    ("B", None, None, "still"), ("C", DAY, None, "fresh")}


def test_stored_dimension_is_updated_in_place(spark):
    dim, changes = _campaigns(spark)
    wh = jobs.Warehouse(new_workspace(spark, "dimension-test"))
    dim.write.parquet(wh.campaigns)
    for _ in range(2):
        jobs.update_campaigns(spark, wh, changes)
        assert {r["campaign_id"]: r["campaign_name"] for r in jobs.read_campaigns(spark, wh).collect()} == {"A": "next", "B": "still", "C": "fresh"}
        assert jobs.read_campaigns(spark, wh).count() == 3


def test_mart_drift_finds_changed_missing_and_new_rows(spark):
    shape = "k string, n long, x double, metric_date date"
    days = [DAY + dt.timedelta(days=i) for i in range(4)]
    stored = spark.createDataFrame([(None, None, 1.0, days[0]), ("a", 1, None, days[1]), ("a", 1, 1.0, days[2])], shape)
    current = spark.createDataFrame([(None, None, 1.0 + 1e-12, days[0]), ("a", 1, 2.0, days[1]), ("b", 1, 1.0, days[3])], shape)
    rows = sorted(map(tuple, mart_drift(stored, current, ["k"]).collect()))
    assert rows == [(days[0], 1, 1, False), (days[1], 1, 1, True), (days[2], 1, 0, True), (days[3], 0, 1, True)]


def test_mart_dates_reach_the_scan_and_keep_exactly_those_dates(spark):
    path = new_workspace(spark, "mart-dates-test")
    times = [NOON - 13 * HOUR, NOON - 12 * HOUR, NOON + 12 * HOUR, NOON + 59 * HOUR, NOON + 60 * HOUR]
    spark.createDataFrame([(t,) for t in times] + [(None,)], "ts timestamp").write.parquet(path)
    kept = spark.read.parquet(path).where(jobs.on_dates("ts", [DAY, DAY + dt.timedelta(days=2)]))
    assert sorted(r[0] for r in kept.collect()) == [times[1], times[3]]
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(ts" in plan and "LessThan(ts" in plan
    assert kept.where(jobs.on_dates("ts", [])).isEmpty()
