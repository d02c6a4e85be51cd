-- Daily and cumulative ad spend per campaign against its budget from the dimension with every change applied.
WITH ads_rec AS (SELECT DISTINCT ON (source_file, line_no) campaign_id, channel, report_date, impressions, clicks, spend_usd, conversions, currency, source_file, line_no, landed_at FROM ad_performance),
ads_clean AS (SELECT * FROM ads_rec WHERE campaign_id IS NOT NULL AND channel IS NOT NULL AND report_date IS NOT NULL),
ads_ranked AS (
    SELECT *, row_number() OVER (PARTITION BY campaign_id, channel, report_date ORDER BY landed_at DESC, source_file DESC, line_no DESC) AS rn
    FROM ads_clean
), ads_silver AS (
    SELECT r.campaign_id, r.channel, r.report_date, r.impressions, r.clicks, r.spend_usd, r.conversions, r.currency, r.source_file, r.line_no, r.landed_at,
           coalesce(c.campaign_name, 'unattributed') AS campaign_name,
           coalesce(c.channel_type, 'unknown') AS channel_type,
           CAST(regexp_extract(r.source_file, 'dt=(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS _ingest_date
    FROM ads_ranked r LEFT JOIN campaigns c ON r.campaign_id = c.campaign_id
    WHERE r.rn = 1
),
dim AS (
WITH rows AS (
    SELECT campaign_id, campaign_name, channel_type, budget_usd, start_date, end_date, 0 AS is_change, NULL::TIMESTAMPTZ AS changed FROM campaigns
    UNION ALL
    SELECT campaign_id, campaign_name, channel_type, budget_usd, start_date, end_date, 1, changed_at FROM campaign_changes
)
SELECT campaign_id, campaign_name, channel_type, budget_usd, start_date, end_date FROM rows
QUALIFY row_number() OVER (PARTITION BY campaign_id ORDER BY is_change DESC, changed DESC NULLS LAST,
    campaign_name DESC NULLS LAST, channel_type DESC NULLS LAST, budget_usd DESC NULLS LAST,
    start_date DESC NULLS LAST, end_date DESC NULLS LAST) = 1
),
budgets AS (SELECT campaign_id, max(budget_usd) AS budget_usd FROM dim GROUP BY campaign_id),
daily AS (SELECT report_date AS metric_date, campaign_id, sum(CAST(spend_usd AS DECIMAL(38,6))) AS spend FROM ads_silver GROUP BY ALL),
running AS (
    SELECT *, sum(spend) OVER (PARTITION BY campaign_id ORDER BY metric_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative
    FROM daily
)
SELECT r.metric_date, r.campaign_id, CAST(r.spend AS DOUBLE) AS spend_usd, CAST(r.cumulative AS DOUBLE) AS cumulative_spend_usd,
       b.budget_usd,
       CAST(round(CAST(CAST(CAST(r.cumulative AS DOUBLE) / CASE WHEN b.budget_usd > 0 THEN b.budget_usd END AS VARCHAR) AS DECIMAL(38,20)), 5) AS DOUBLE) AS budget_used,
       CAST(r.cumulative AS DOUBLE) > b.budget_usd AS over_budget
FROM running r LEFT JOIN budgets b ON r.campaign_id = b.campaign_id
