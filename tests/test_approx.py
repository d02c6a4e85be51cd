"""Approximate distinct counts stay within their error bounds and are exact for small counts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marketlake.operators.marts import approx_distinct
from marketlake.plans import standard


def _check(pairs):
    """``pairs`` holds (estimate, exact); bounds: 5% in 95% of rows, 10% in all, exact below 100."""
    assert pairs
    within5 = 0
    for est, exact in pairs:
        if exact < 100:
            assert est == exact, (est, exact)
        err = abs(est - exact) / max(exact, 1)
        assert err <= 0.10, (est, exact)
        within5 += err <= 0.05
    assert within5 >= 0.95 * len(pairs)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_channel_visitors_approx(spark, data_dir, dataset):
    root = str(data_dir / dataset)
    approx = standard.web_visitors_approx(spark, root)
    exact = standard.channel_attribution_daily(spark, root)
    joined = approx.join(exact, ["metric_date", "channel_type"], "full_outer").collect()
    assert all(r["visitors_approx"] is not None and r["visitors"] is not None for r in joined)
    _check([(r["visitors_approx"], r["visitors"]) for r in joined])
    _check([(r["sessions_approx"], r["sessions"]) for r in joined])


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_campaign_reach_approx(spark, data_dir, dataset):
    root = str(data_dir / dataset)
    approx = standard.campaign_reach_approx(spark, root)
    web = standard.web_dedupe_latest(spark, root).where(F.col("utm_campaign_id").isNotNull())
    exact = web.groupBy("utm_campaign_id").agg(
        F.count(F.lit(1)).alias("exact_events"), F.count_distinct("visitor_id").alias("exact_reach"))
    joined = approx.join(exact, "utm_campaign_id", "full_outer").collect()
    assert all(r["events"] == r["exact_events"] for r in joined)
    _check([(r["reach_approx"], r["exact_reach"]) for r in joined])


def test_many_groups_of_99_ids_are_counted_exactly(spark):
    # One of the ids is the empty string; a null is no id.
    ids = F.when(F.col("id") % 100 == 0, "").when(F.col("id") % 100 != 1, F.col("id").cast("string"))
    rows = spark.range(20_000 * 100).select(F.floor(F.col("id") / 100).alias("g"), ids.alias("visitor"))
    counts = rows.groupBy("g").agg(approx_distinct("visitor").alias("n")).groupBy("n").count().collect()
    assert [tuple(r) for r in counts] == [(99, 20_000)]
