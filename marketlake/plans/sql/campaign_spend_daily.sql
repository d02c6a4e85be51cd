-- Ad spend and delivery per campaign, channel and day.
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
spend AS (
    SELECT report_date AS metric_date, campaign_id, channel, max(campaign_name) AS campaign_name, max(channel_type) AS channel_type,
           CAST(sum(CAST(spend_usd AS DECIMAL(38,6))) AS DOUBLE) AS spend_usd, CAST(sum(impressions) AS BIGINT) AS impressions,
           CAST(sum(clicks) AS BIGINT) AS clicks, CAST(sum(conversions) AS BIGINT) AS conversions
    FROM ads_silver GROUP BY report_date, campaign_id, channel
)
SELECT * FROM spend
