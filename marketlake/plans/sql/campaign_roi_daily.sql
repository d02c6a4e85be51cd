-- Daily return on ad spend, cost per acquisition and click-through per campaign and channel.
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
crm_rec AS (SELECT DISTINCT ON (source_file, line_no) lead_id, opportunity_id, campaign_id, stage, stage_change_ts, deal_value_usd, owner_region, source_file, line_no, landed_at FROM crm_stage_changes),
crm_clean AS (SELECT * FROM crm_rec WHERE lead_id IS NOT NULL AND stage IS NOT NULL AND stage_change_ts IS NOT NULL),
crm_ranked AS (
    SELECT *, row_number() OVER (PARTITION BY lead_id, stage, stage_change_ts ORDER BY landed_at DESC, source_file DESC, line_no DESC) AS rn
    FROM crm_clean
), crm_silver AS (
    SELECT r.lead_id, r.opportunity_id, r.campaign_id, r.stage, r.stage_change_ts, r.deal_value_usd, r.owner_region, r.source_file, r.line_no, r.landed_at,
           coalesce(c.campaign_name, 'unattributed') AS campaign_name,
           coalesce(c.channel_type, 'unknown') AS channel_type,
           CAST(regexp_extract(r.source_file, 'dt=(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS _ingest_date
    FROM crm_ranked r LEFT JOIN campaigns c ON r.campaign_id = c.campaign_id
    WHERE r.rn = 1
),
spend AS (
    SELECT report_date AS metric_date, campaign_id, channel, max(campaign_name) AS campaign_name, max(channel_type) AS channel_type,
           CAST(sum(CAST(spend_usd AS DECIMAL(38,6))) AS DOUBLE) AS spend_usd, CAST(sum(impressions) AS BIGINT) AS impressions,
           CAST(sum(clicks) AS BIGINT) AS clicks, CAST(sum(conversions) AS BIGINT) AS conversions
    FROM ads_silver GROUP BY report_date, campaign_id, channel
),
won AS (
    SELECT CAST(timezone('UTC', stage_change_ts) AS DATE) AS metric_date, campaign_id,
           CAST(sum(CAST(deal_value_usd AS DECIMAL(38,6))) AS DOUBLE) AS revenue_usd, CAST(count(*) AS BIGINT) AS deals_won
    FROM crm_silver WHERE stage = 'closed_won' GROUP BY ALL
)
SELECT s.campaign_id, s.channel, s.campaign_name, s.channel_type, s.spend_usd, s.impressions, s.clicks, s.conversions,
       coalesce(w.revenue_usd, 0.0) AS revenue_usd, w.deals_won,
       CASE WHEN s.spend_usd <> 0 THEN CAST(round(CAST(CAST(coalesce(w.revenue_usd, 0.0) / s.spend_usd AS VARCHAR) AS DECIMAL(38,20)), 3) AS DOUBLE) END AS roas,
       CAST(round(CAST(CAST(s.spend_usd / greatest(coalesce(s.conversions, 1), 1) AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS cpa_usd,
       CAST(round(CAST(CAST(s.clicks / greatest(coalesce(s.impressions, 1), 1) AS VARCHAR) AS DECIMAL(38,20)), 5) AS DOUBLE) AS ctr,
       s.metric_date
FROM spend s LEFT JOIN won w ON s.metric_date = w.metric_date AND s.campaign_id = w.campaign_id
