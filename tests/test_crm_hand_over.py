"""The hand-over of legacy CRM rows to silver, and the cross-feed funnel, on small rows with known results."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from marketlake.contracts import ADS, CRM, EMAIL, WEB
from marketlake.operators.marts import campaign_full_funnel

DAY = dt.date(2026, 3, 9)
NOON = dt.datetime(2026, 3, 8, 12)
EXTRACT = (
    "lead_id string, stage_code string, stage_change_ts timestamp, campaign_id string, deal_value_usd double, "
    "owner_region string, lead_note string, last_updated_ts timestamp, cdc_flag string"
)


def _frame(spark, schema, rows):
    """Rows given as dicts; columns left out are null."""
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema)


def test_full_funnel_joins_feeds_per_day_and_campaign(spark):
    day = dt.date(2026, 3, 8)
    ads = _frame(spark, ADS.schema, [
        dict(campaign_id="c", channel="x", report_date=day, spend_usd=1.5, clicks=2),
        dict(campaign_id="c", channel="y", report_date=day, spend_usd=2.0, clicks=None),
        dict(campaign_id="", channel="x", report_date=day, spend_usd=9.0, clicks=9),
    ])
    web = _frame(spark, WEB.schema, [
        dict(event_id=str(n), visitor_id=v, event_ts=NOON, event_type=e, utm_campaign_id=c)
        for n, (v, e, c) in enumerate([("v", "page_view", "c"), ("v", "goal_completion", "c"), ("w", "page_view", "c"), ("w", "page_view", None)])
    ])
    crm = _frame(spark, CRM.schema, [
        dict(lead_id="l", stage="new", stage_change_ts=NOON, campaign_id="d"),
        dict(lead_id="l", stage="closed_won", stage_change_ts=NOON, campaign_id="d", deal_value_usd=10.0),
    ])
    email = _frame(spark, EMAIL.schema, [dict(event_ts=NOON, event_type="click", linked_ad_campaign_id="c")])
    found = campaign_full_funnel(ads, web, crm, email).orderBy("campaign_id").drop("metric_date").collect()
    assert found == [
        Row("c", 3.5, 2, 2, 1, 0, 0, None, 1),
        Row("d", None, None, 0, 0, 1, 1, 10.0, 0),
    ]
    assert campaign_full_funnel(ads, web, crm, email).where(F.col("metric_date") != day).isEmpty()
