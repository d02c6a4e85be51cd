"""Operators on small rows built here: rule catalog, cleansing, pseudonyms, masking."""

from __future__ import annotations

import datetime as dt
import hashlib

import pytest

from marketlake.contracts import ADS, CRM, get_contract
from marketlake.operators.cleanse import day_slice, drop_null_keys, mask_columns, pseudonymize
from marketlake.operators.quality import apply_rules, split_required

T0 = dt.datetime(2026, 3, 2, 3)
T1 = dt.datetime(2026, 3, 3, 3)
ADS_COLS = ("campaign_id string, channel string, report_date date, spend_usd double, "
            "landed_at timestamp, source_file string, line_no int")


def test_ad_rules_quarantine_dedupe_and_flag(spark):
    d = dt.date(2026, 3, 1)
    rows = [
        ("CMP-1", "google_ads", d, 10.0, T0, "f0", 1),
        ("CMP-1", "google_ads", d, 12.0, T1, "f1", 1),        # redelivery: newest wins
        ("CMP-2", None, d, 5.0, T0, "f0", 2),                  # missing channel: quarantined
        ("CMP-3", "meta_ads", d, -1.0, T0, "f0", 3),           # below range: flagged, kept
        ("CMP-4", "meta_ads", d, 1_000_000.0, T0, "f0", 4),    # upper bound is inclusive
        ("CMP-5", "meta_ads", d, None, T0, "f0", 5),           # null passes the range
    ]
    out = apply_rules(spark.createDataFrame(rows, ADS_COLS), ADS.rules)
    kept = {(r["campaign_id"], r["spend_usd"]): r["_flags"] for r in out.kept.collect()}
    assert kept == {("CMP-1", 12.0): [], ("CMP-3", -1.0): ["range_check"], ("CMP-4", 1_000_000.0): [],
                    ("CMP-5", None): []}
    assert [r["campaign_id"] for r in out.quarantined.collect()] == ["CMP-2"]
    report = {r["rule"]: (r["action"], r["violations"]) for r in out.report.collect()}
    assert report == {"not_null": ("quarantine", 1), "uniqueness": ("dedupe_keep_latest", 1),
                      "range_check": ("flag", 1)}


def test_crm_rules_flag_unknown_stage_and_orphan_campaign(spark):
    rows = [("L1", "mql", T0, "CMP-1"), ("L2", "nurture", T0, None), ("L3", "sql", T0, "CMP-9"),
            ("L4", None, T0, "CMP-1")]
    df = spark.createDataFrame(rows, "lead_id string, stage string, stage_change_ts timestamp, campaign_id string")
    dim = spark.createDataFrame([("CMP-1",)], "campaign_id string")
    out = apply_rules(df, CRM.rules, {"campaigns": dim})
    flags = {r["lead_id"]: r["_flags"] for r in out.kept.collect()}
    assert flags == {"L1": [], "L2": ["allowed_values"], "L3": ["referential_integrity"]}
    report = {r["rule"]: r["violations"] for r in out.report.collect()}
    assert report == {"not_null": 1, "allowed_values": 1, "referential_integrity": 1}


@pytest.mark.parametrize("newest,alert", [(dt.datetime(2026, 3, 1, 10), 0), (dt.datetime(2026, 3, 1, 8, 59), 1)])
def test_freshness_rule_alerts_past_three_hours(spark, newest, alert):
    rules = get_contract("web_analytics_events").rules
    df = spark.createDataFrame([("e1", "v1", newest)], "event_id string, visitor_id string, event_ts timestamp")
    df = df.selectExpr("*", "timestamp'2026-03-01 00:00:00' AS landed_at", "'f' AS source_file", "1 AS line_no")
    out = apply_rules(df, rules, as_of=dt.datetime(2026, 3, 1, 12))
    report = {r["rule"]: r["violations"] for r in out.report.collect()}
    assert report["freshness"] == alert


def test_rows_without_a_required_value_are_set_aside(spark):
    df = spark.createDataFrame([("a", None), ("", "b"), (None, "c"), (None, None)], "x string, y string")
    clean, bad = split_required(df, ["x"])
    assert sorted(map(tuple, clean.collect())) == [("", "b"), ("a", None)]
    assert sorted((r["y"] or "", r["_quarantine_reason"]) for r in bad.collect()) == [("", "missing_required_field"), ("c", "missing_required_field")]
    assert [part.count() for part in split_required(df, [])] == [4, 0]


def test_drop_null_keys_and_day_slice(spark):
    df = spark.createDataFrame(
        [("a", dt.datetime(2026, 3, 1, 23, 59, 59)), ("b", dt.datetime(2026, 3, 2, 0, 0)), (None, T0)],
        "k string, ts timestamp")
    assert sorted(r["k"] for r in drop_null_keys(df, ["k"]).collect()) == ["a", "b"]
    assert [r["k"] for r in day_slice(df, "ts", "2026-03-01").collect()] == ["a"]
    assert sorted(str(r["k"]) for r in day_slice(df, "ts", "2026-03-02", "2026-03-03").collect()) == ["None", "b"]


def test_pseudonymize_and_mask(spark):
    # Made-up identifiers and phone number for the test.
    df = spark.createDataFrame([("VIS-ABC", None, "Ab-12345")], "visitor_id string, session_id string, phone string")
    row = mask_columns(pseudonymize(df, ["visitor_id", "session_id"], "s1"), ["phone"], keep_last=2).first()
    assert row["visitor_id"] == hashlib.sha256(b"s1VIS-ABC").hexdigest()
    assert row["session_id"] is None
    assert row["phone"] == "Xx-nnn45"


def test_reconcile_pairs_keys_null_safely_and_keeps_one_sided_rows(spark):
    from marketlake.operators.history import reconcile

    left = spark.createDataFrame([("2026-03-01", "new", 3), (None, "mql", 1)], "d string, stage string, n long")
    right = spark.createDataFrame([("2026-03-01", "new", 2), (None, "mql", 1), ("2026-03-02", "sql", 4)],
                                  "d string, stage string, n long")
    rows = {(r["d"], r["stage"]): (r["legacy_n"], r["new_n"])
            for r in reconcile(left, right, ["d", "stage"], ["n"], ("legacy", "new")).collect()}
    assert rows == {("2026-03-01", "new"): (3, 2), (None, "mql"): (1, 1), ("2026-03-02", "sql"): (None, 4)}


def test_enrichment_salted_join_equals_broadcast_join(spark):
    from marketlake.operators.enrich import enrich_campaign

    # Made-up campaigns: one hot key, a repeated dimension key, a null key and an unknown key.
    facts = spark.createDataFrame(
        [(f"e{i}", "CMP-1" if i % 3 else None) for i in range(60)] + [("x1", "CMP-9"), ("x2", "CMP-2")],
        "event_id string, utm_campaign_id string")
    dim = spark.createDataFrame(
        [("CMP-1", "Spring", "paid_search"), ("CMP-2", "Fall", None), ("CMP-2", "Fall", "direct")],
        "campaign_id string, campaign_name string, channel_type string")
    broadcast = sorted(map(tuple, enrich_campaign(facts, dim, "utm_campaign_id").collect()), key=str)
    salted = sorted(map(tuple, enrich_campaign(facts, dim, "utm_campaign_id", max_broadcast_rows=0).collect()), key=str)
    assert broadcast == salted
    assert len(salted) == 62
    by_id = {r[0]: r for r in salted}
    assert by_id["e0"][2:] == ("unattributed", "unknown")
    assert by_id["e1"][2:] == ("Spring", "paid_search")
    assert by_id["x1"][2:] == ("unattributed", "unknown")
    assert by_id["x2"][2:] == ("Fall", "direct")
