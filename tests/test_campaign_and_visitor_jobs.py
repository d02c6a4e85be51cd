"""Touch attribution, change rollout and visitor erasure on small made-up rows with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from marketlake.contracts import ADS, EMAIL, EMAIL_HEADER, WEB
from marketlake.operators.attribution import touch_attribution
from marketlake.operators.erasure import lines_naming
from marketlake.plans import erasure, jobs, layers, rollout
from marketlake.session import new_workspace

DAY = dt.date(2026, 3, 2)
NOON = dt.datetime(2026, 3, 2, 12)
HOUR = dt.timedelta(hours=1)


def _web(spark, rows):
    return spark.createDataFrame(rows, "visitor_id string, event_id string, event_ts timestamp, event_type string, utm_campaign_id string")


def test_credit_over_the_hours_before_a_goal(spark):
    goal = "goal_completion"
    web = _web(spark, [
        ("v", "1", NOON - 169 * HOUR, "page_view", "late"), ("v", "2", NOON - 168 * HOUR, "page_view", "A"), ("v", "3", NOON - HOUR, "page_view", "B"),
        ("v", "4", NOON - HOUR, "page_view", "A"), ("v", "5", NOON, goal, ""), ("v", "6", NOON, "page_view", "C"), ("v", "7", NOON + HOUR, "page_view", "after"),
        ("v", "8", NOON + 12 * HOUR, goal, "D"),  # the next day; B, A, C, "after" and D are in reach
        ("w", "9", NOON, goal, None), ("x", "10", NOON, goal, "A"), ("x", "11", NOON, goal, "A"),
    ])
    ads = spark.createDataFrame([(DAY, "A", 4), (DAY, "A", None), (DAY, "Z", None)], "report_date date, campaign_id string, conversions int")
    next_day = DAY + dt.timedelta(days=1)
    found = {(r[0], r[1]): (r[2], r[3], round(r[4], 9), r[5]) for r in touch_attribution(web, ads).collect()}
    third, fifth = round(1 / 3, 9), 0.2
    assert found == {
        (DAY, "A"): (3, 2, 2 + third, 4), (DAY, "B"): (0, 0, third, None), (DAY, "C"): (0, 1, third, None), (DAY, "Z"): (0, 0, 0, None),
        (DAY, "unattributed"): (1, 1, 1, None), (next_day, "A"): (0, 0, fifth, None), (next_day, "B"): (1, 0, fifth, None),
        (next_day, "C"): (0, 0, fifth, None), (next_day, "after"): (0, 0, fifth, None), (next_day, "D"): (0, 1, fifth, None),
    }


def test_single_events_are_shuffled_once_for_all_credits(spark):
    web = new_workspace(spark, "t-touches")
    _web(spark, [("v", "1", NOON - HOUR, "page_view", "A"), ("v", "2", NOON, "goal_completion", None)]).write.parquet(web)
    ads = spark.createDataFrame([], "report_date date, campaign_id string, conversions int")
    found = touch_attribution(spark.read.parquet(web), ads)
    assert [tuple(r)[1:5] for r in found.collect()] == [("A", 1, 1, 1.0)]
    plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    by_visitor = [line for line in plan.splitlines() if "hashpartitioning(visitor_id" in line]
    assert len([line for line in by_visitor if "ReusedExchange" not in line]) == 1


@pytest.fixture
def lake(spark):
    """Web, ad and email rows of two landing days, loaded under an old dimension."""
    wh = jobs.Warehouse(new_workspace(spark, "t-lake"))
    dimension = spark.createDataFrame([("A", "Old", "direct", 1.0, "s", None), ("B", "Same", None, 1.0, "s", None)], jobs.CAMPAIGN_SCHEMA)
    dimension.write.parquet(wh.campaigns)

    def landed(contract, rows):
        known = [dict(source_file=f"{contract.name}/dt=2026-03-0{day}/f", line_no=n, landed_at=NOON + day * 24 * HOUR) | row for n, (day, row) in enumerate(rows, 1)]
        fields = [*contract.landed_schema.fields]
        table = spark.createDataFrame([tuple(r.get(f.name) for f in fields) for r in known], contract.landed_schema)
        return layers.Delivery(table.selectExpr("*", "cast(null as string) as line", "cast(null as string) as reason"))

    web = landed(WEB, [(2, dict(event_id="1", visitor_id="VIS-1", event_ts=NOON, utm_campaign_id="A")), (3, dict(event_id="2", visitor_id="VIS-2", event_ts=NOON, utm_campaign_id="B")),
                       (3, dict(event_id="3", visitor_id="VIS-12", event_ts=NOON + 24 * HOUR, utm_campaign_id="C")), (3, dict(visitor_id="VIS-1", event_ts=NOON))])
    ads = landed(ADS, [(2, dict(campaign_id="A", channel="x", report_date=DAY, spend_usd=1.0))])
    text = [EMAIL_HEADER, f"e1,EML-1,VIS-1,open,{NOON},A", f"e2,EML-1,VIS-3,open,{NOON},", f"e3,EML-1,VIS-1,open,{NOON}", "e4,VIS-3", f"e5,EML-1,,open,{NOON},"]
    lines = spark.createDataFrame([(f"{EMAIL.name}/dt=2026-03-02/f", n, x, NOON) for n, x in enumerate(text, 1)], "source_file string, line_no int, line string, landed_at timestamp")
    parse = layers.parse_email_lines(lines)

    def load():
        for contract, delivery in ((WEB, web), (ADS, ads), (EMAIL, layers.Delivery(parse.lines, parse.files))):
            jobs.load_bronze(spark, wh, contract.name, delivery)
            jobs.run_silver(spark, wh, contract.name, None, jobs.read_campaigns(spark, wh))

    load()
    return wh, load


def test_changed_campaigns_reach_silver_and_marts(spark, lake):
    wh, _ = lake
    changes = spark.createDataFrame(
        [("A", "New", "direct", 1.0, "s", None, NOON), ("B", "Same", None, 9.0, "s", None, NOON), ("C", None, "referral", 1.0, "s", None, NOON), ("D", "x", "direct", 1.0, "s", None, NOON)],
        "campaign_id string, campaign_name string, channel_type string, budget_usd double, start_date string, end_date string, changed_at timestamp")
    first = {tuple(r) for r in rollout.roll_out_changes(spark, wh, changes).collect()}
    assert first == {(WEB.name, DAY, 1), (WEB.name, DAY + dt.timedelta(days=1), 1), (ADS.name, DAY, 1), (EMAIL.name, DAY, 1)}
    labels = {r["event_id"]: (r["campaign_name"], r["channel_type"]) for r in jobs.read_silver(spark, wh, WEB.name).collect()}
    assert labels == {"1": ("New", "direct"), "2": ("Same", "unknown"), "3": ("unattributed", "referral")}
    assert [r["campaign_name"] for r in spark.read.parquet(wh.mart("campaign_roi_daily")).collect()] == ["New"]
    assert jobs.read_campaigns(spark, wh).where("campaign_id = 'B'").first()["budget_usd"] == 9.0
    stored = set(jobs.read_silver(spark, wh, WEB.name).inputFiles())
    assert rollout.roll_out_changes(spark, wh, changes).count() == 0
    assert set(jobs.read_silver(spark, wh, WEB.name).inputFiles()) == stored


def test_relabelled_rows_stay_gathered_by_landing_day(spark, lake, monkeypatch):
    wh, _ = lake
    changed = spark.createDataFrame([("A", "New", "direct", 1.0, "s", None, NOON)], "campaign_id string, campaign_name string, channel_type string, budget_usd double, start_date string, end_date string, changed_at timestamp")
    hint, shuffles = type(changed).hint, []
    monkeypatch.setattr(type(changed), "hint", lambda df, *how: shuffles.append(how) or hint(df, *how))
    assert rollout.roll_out_changes(spark, wh, changed).count() == 3
    assert ("rebalance", "_ingest_date") not in shuffles


def test_erased_visitors_stay_erased(spark, lake):
    wh, load = lake
    ids = spark.createDataFrame([("VIS-1",), ("",), (None,), ("VIS-1",)], "visitor_id string")
    erase = lambda: {(r["source"].split("_")[0], r["layer"]): (r["erased"], r["kept"]) for r in erasure.erase_visitors(spark, wh, ids).collect()}
    first = {("web", "bronze"): (1, 2), ("web", "quarantine"): (1, 0), ("web", "silver"): (1, 2), ("email", "bronze"): (1, 2),
             ("email", "quarantine"): (0, 0), ("email", "silver"): (1, 2), ("email", "malformed"): (1, 1)}
    again = {k: (0, kept) for k, (_, kept) in first.items()}
    assert erase() == first
    load()
    assert erase() == again
    assert {r["visitor_id"] for r in jobs.read_silver(spark, wh, EMAIL.name).collect()} == {"VIS-3", None}


def test_lines_are_found_by_any_id_inside_them(spark):
    lines = spark.createDataFrame([("f", 1, "a,VIS-9x"), ("f", 2, "é9é"), ("f", 3, ""), ("f", 4, "VIS-")], "source_file string, line_no int, line string")
    named = lambda *ids: sorted(r["line_no"] for r in lines_naming(lines, spark.createDataFrame([(i,) for i in ids], "visitor_id string")).collect())
    assert (named("VIS-9", "9é"), named("VIS-", "9"), named("none"), named()) == ([1, 2], [1, 2, 4], [], [])
