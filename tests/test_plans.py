"""Plan checks: no Python per row, the dimension broadcast, scans pruned to the columns used."""

from __future__ import annotations

import pytest

from marketlake.contracts import WEB
from marketlake.plans import layers, reports

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")

# Reports whose result or groups come from the campaign dimension.
LABELLED = {
    "campaign_roi_daily": reports.campaign_roi_daily,
    "channel_attribution_daily": reports.channel_attribution_daily,
    "channel_attribution_with_spend": reports.channel_attribution_with_spend,
    "web_campaign_enrich": reports.web_campaign_enrich,
    "campaign_budget_pacing": reports.campaign_budget_pacing,
    "silver_web": lambda spark, root: layers.silver(spark, root, WEB),
}
OTHERS = {
    "funnel_by_stage_daily": reports.funnel_by_stage_daily,
    "email_engagement_daily": reports.email_engagement_daily,
    "campaign_full_funnel": reports.campaign_full_funnel,
    "bronze_email": lambda spark, root: reports.bronze(spark, root, "email_campaign_engagement"),
    "feed_rule_report": reports.feed_rule_report,
}


def _plan(df) -> str:
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "FileScan parquet" in plan and ("Exchange" in plan or "HashAggregate" in plan), "the plan must do the report's work"
    return plan


@pytest.mark.parametrize("name", [*LABELLED, *OTHERS])
def test_reports_run_without_python_and_broadcast_the_dimension(spark, data_dir, name):
    plan = _plan((LABELLED | OTHERS)[name](spark, str(data_dir / "sf0.01")))
    assert not any(node in plan for node in PYTHON_NODES), plan
    if name in LABELLED:
        assert "BroadcastHashJoin" in plan


def test_channel_attribution_reads_only_the_columns_it_needs(spark, data_dir):
    plan = _plan(reports.channel_attribution_daily(spark, str(data_dir / "sf0.01")))
    scans = [line.split("ReadSchema:")[1] for line in plan.splitlines() if "web_events" in line and "ReadSchema" in line]
    assert scans
    assert not any("page_url" in scan or "country_code" in scan for scan in scans)
