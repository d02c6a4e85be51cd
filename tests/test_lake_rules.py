"""Rules of the lake's jobs on small rows written by hand."""

from __future__ import annotations

import datetime as dt
import time

import pytest
from pyspark.sql import functions as F

from marketlake.contracts import ADS
from marketlake.operators import history, marts
from marketlake.plans import jobs
from marketlake.session import new_workspace


def test_logged_times_are_true_in_any_time_zone(spark, monkeypatch):
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        wh = jobs.Warehouse(new_workspace(spark, "clock"))
        jobs.audit(spark, wh, "test", "clock", "succeeded")
        logged = jobs.read_audit(spark, wh)
        assert abs(logged.select(F.unix_timestamp(logged.columns[0])).first()[0] - time.time()) < 120
    finally:
        monkeypatch.undo()
        time.tzset()


def test_a_stored_table_with_other_types_is_refused(spark):
    wh = jobs.Warehouse(new_workspace(spark, "drift"))
    schema = jobs.bronze_schema(ADS)
    rows = spark.createDataFrame([], schema)
    jobs.check_schema(rows, schema, wh.bronze(ADS.name))
    stored = spark.range(1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])
    stored = stored.withColumn("clicks", F.lit("12")).withColumn("_ingest_date", F.lit(dt.date(2026, 3, 1)))
    stored.write.partitionBy("_ingest_date").parquet(wh.bronze(ADS.name))
    with pytest.raises(ValueError, match="clicks"):
        jobs.check_schema(rows, schema, wh.bronze(ADS.name))


def test_an_active_feed_without_a_contract_stops_the_daily_run(spark, tmp_path):
    control = spark.createDataFrame([("new_feed", "json", 1)], "source_name string, file_format string, is_active int")
    control.write.parquet(f"{tmp_path}/feed_control.parquet")
    spark.createDataFrame([], "campaign_id string, campaign_name string, channel_type string").write.parquet(f"{tmp_path}/campaigns.parquet")
    with pytest.raises(ValueError, match="new_feed"):
        jobs.run_daily(spark, str(tmp_path), jobs.Warehouse(new_workspace(spark, "daily")), "2026-03-02")


def test_an_empty_id_counts_as_a_visitor(spark):
    rows = spark.createDataFrame([("",), ("a",), ("a",), (None,)], "visitor_id string")
    assert rows.agg(marts.approx_distinct("visitor_id")).first()[0] == 2


def test_return_on_spend_by_hand(spark):
    day = dt.date(2026, 3, 1)
    spend = spark.createDataFrame(
        [(day, "C1", "google_ads", "One", "paid_search", 100.0, 1000, 50, 4), (day, "C1", "meta_ads", "One", "paid_search", 0.0, 0, 5, None)],
        "metric_date date, campaign_id string, channel string, campaign_name string, channel_type string, spend_usd double, impressions long, clicks long, conversions long")
    won = spark.createDataFrame([(day, "C1", 250.0, 2), (day, "C9", 999.0, 1)], "metric_date date, campaign_id string, revenue_usd double, deals_won long")
    got = {r["channel"]: (r["revenue_usd"], r["deals_won"], r["roas"], r["cpa_usd"], r["ctr"]) for r in marts.campaign_roi(spend, won).collect()}
    assert got == {"google_ads": (250.0, 2, 2.5, 25.0, 0.05), "meta_ads": (250.0, 2, None, 0.0, 5.0)}


def test_expiry_compares_only_versions_of_repeated_keys(spark, monkeypatch):
    wh, fields = jobs.Warehouse(new_workspace(spark, "expiry")), jobs.bronze_schema(ADS).fields
    day = lambda n: dt.date(2026, 3, 1) + dt.timedelta(days=n)
    known = [dict(campaign_id=c, channel="x", report_date=day(0), source_file=f"f{n}", line_no=1, landed_at=dt.datetime(2026, 3, 1 + n), _ingest_date=day(n))
             for c, n in (("A", 0), ("A", 1), ("A", 2), ("B", 0), ("C", 1))]
    rows = spark.createDataFrame([tuple(r.get(f.name) for f in fields) for r in known], jobs.bronze_schema(ADS))
    rows.write.partitionBy("_ingest_date").parquet(wh.bronze(ADS.name))
    compared, expire = [], history.expire_versions
    monkeypatch.setattr(history, "expire_versions", lambda versions, *how: compared.append(versions.count()) or expire(versions, *how))
    # "A" has versions of three days; the first was replaced over a day before.
    counts = jobs.expire_bronze(spark, wh, ADS.name, dt.datetime(2026, 3, 3, 12), retain_hours=24)
    assert [tuple(r) for r in counts.collect()] == [(ADS.name, 5, 4, 1)]
    assert compared == [3]
    left = jobs.read_bronze(spark, wh, ADS.name).select("campaign_id", "_ingest_date")
    assert sorted(map(tuple, left.collect())) == [("A", day(1)), ("A", day(2)), ("B", day(0)), ("C", day(1))]
