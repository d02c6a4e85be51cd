"""Properties of deduplication and the bronze split over generated rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marketlake.contracts import ADS
from marketlake.operators.dedupe import keep_latest, keep_latest_stored, split_repeated
from marketlake.plans import layers

KEYS = st.sampled_from(["CMP-1", "CMP-2", None, ""])
ROWS = st.lists(
    st.tuples(KEYS, st.sampled_from(["google_ads", None]), st.integers(0, 3), st.integers(0, 5), st.integers(1, 4)),
    min_size=0, max_size=25,
)
SCHEMA = ("campaign_id string, channel string, report_date date, impressions int, clicks int, spend_usd double, "
          "conversions int, currency string, source_file string, line_no int, landed_at timestamp")


def _frame(spark, rows):
    base = dt.datetime(2026, 3, 1, 3)
    data = [
        (cid, ch, dt.date(2026, 3, 1) + dt.timedelta(days=d), 10, 1, float(v), 1, "USD",
         f"landing/ad_campaign_performance/dt=2026-03-0{f}/part.json", i + 1, base + dt.timedelta(days=f))
        for i, (cid, ch, d, v, f) in enumerate(rows)
    ]
    return spark.createDataFrame(data, SCHEMA)


@settings(max_examples=12, deadline=None)
@given(ROWS)
def test_keep_latest_ignores_input_order_and_is_idempotent(spark, rows):
    df = _frame(spark, rows)
    once = Counter(map(tuple, keep_latest(df, ADS.natural_key).collect()))
    shuffled = Counter(map(tuple, keep_latest(df.orderBy("line_no", ascending=False), ADS.natural_key).collect()))
    twice = Counter(map(tuple, keep_latest(keep_latest(df, ADS.natural_key), ADS.natural_key).collect()))
    assert once == shuffled == twice
    assert len({(r[0], r[1], r[2]) for r in once}) == sum(once.values())


@settings(max_examples=12, deadline=None)
@given(ROWS)
def test_bronze_clean_plus_quarantined_is_the_input(spark, rows):
    df = _frame(spark, rows)
    split = layers.bronze_split(df, ADS, dt.datetime(2026, 3, 10))
    clean, bad = split.clean.count(), split.quarantined.count()
    assert clean + bad == df.count()
    assert all(r["_quarantine_reason"] == "missing_required_field" for r in split.quarantined.collect())


def test_only_rows_with_a_repeated_key_are_shuffled(spark, tmp_path):
    rows = [("CMP-1", "google_ads", 0, 1, 1), ("CMP-1", "google_ads", 0, 2, 2), (None, None, 1, 3, 1), (None, None, 1, 4, 2)]
    _frame(spark, rows + [(f"CMP-{n}", "google_ads", 2, n, 3) for n in range(2, 9)]).write.parquet(str(tmp_path / "rows"))
    df = spark.read.parquet(str(tmp_path / "rows")).withColumn("day", F.to_date("landed_at"))
    once, repeated = split_repeated(df, ADS.natural_key)
    assert (once.count(), repeated.count()) == (7, 4)
    assert "Exchange hashpartitioning" not in once._jdf.queryExecution().toString()
    latest = Counter(map(tuple, keep_latest(df, ADS.natural_key).collect()))
    assert Counter(map(tuple, keep_latest_stored(df, ADS.natural_key, "day").collect())) == latest
    none, every = split_repeated(df, ADS.natural_key, max_repeated=1)
    assert (none.count(), every.count()) == (0, 11)
