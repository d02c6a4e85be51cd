-- One row per day and campaign across the four feeds.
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
web_rec AS (SELECT DISTINCT ON (source_file, line_no) event_id, visitor_id, session_id, event_ts, event_type, page_url, utm_campaign_id, utm_channel, country_code, source_file, line_no, landed_at FROM web_events),
web_clean AS (SELECT * FROM web_rec WHERE event_id IS NOT NULL AND visitor_id IS NOT NULL AND event_ts IS NOT NULL),
web_ranked AS (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY landed_at DESC, source_file DESC, line_no DESC) AS rn
    FROM web_clean
), web_silver AS (
    SELECT r.event_id, r.visitor_id, r.session_id, r.event_ts, r.event_type, r.page_url, r.utm_campaign_id, r.utm_channel, r.country_code, r.source_file, r.line_no, r.landed_at,
           coalesce(c.campaign_name, 'unattributed') AS campaign_name,
           coalesce(c.channel_type, 'unknown') AS channel_type,
           CAST(regexp_extract(r.source_file, 'dt=(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS _ingest_date
    FROM web_ranked r LEFT JOIN campaigns c ON r.utm_campaign_id = c.campaign_id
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
email_src AS (
    SELECT DISTINCT ON (source_file, line_no) source_file, line_no, line, landed_at FROM email_lines
), email_files AS (
    SELECT source_file, coalesce(max(CASE WHEN line_no = 1 THEN line END) = 'engagement_id,email_campaign_id,visitor_id,event_type,event_ts,linked_ad_campaign_id', false) AS accepted
    FROM email_src GROUP BY source_file
), email_fields AS (
    SELECT l.source_file, l.line_no, l.landed_at, f.accepted, len(string_split(l.line, ',')) AS n,
           nullif(regexp_replace(string_split(l.line, ',')[1], '^"(.*)"$', '\1'), '') AS engagement_id,
           nullif(regexp_replace(string_split(l.line, ',')[2], '^"(.*)"$', '\1'), '') AS email_campaign_id,
           nullif(regexp_replace(string_split(l.line, ',')[3], '^"(.*)"$', '\1'), '') AS visitor_id,
           nullif(regexp_replace(string_split(l.line, ',')[4], '^"(.*)"$', '\1'), '') AS event_type,
           nullif(regexp_replace(string_split(l.line, ',')[5], '^"(.*)"$', '\1'), '') AS ts_text,
           nullif(regexp_replace(string_split(l.line, ',')[6], '^"(.*)"$', '\1'), '') AS linked_ad_campaign_id
    FROM email_src l JOIN email_files f USING (source_file)
    WHERE l.line_no > 1 AND l.line <> ''
), email_typed AS (
    SELECT *, CASE WHEN regexp_full_match(ts_text, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                   THEN timezone('UTC', try_strptime(ts_text, '%Y-%m-%d %H:%M:%S')) END AS event_ts
    FROM email_fields
), email_rows AS (
    SELECT engagement_id, email_campaign_id, visitor_id, event_type, event_ts, linked_ad_campaign_id,
           source_file, line_no, landed_at
    FROM email_typed WHERE accepted AND n = 6 AND (ts_text IS NULL OR event_ts IS NOT NULL)
),
email_rec AS (SELECT * FROM email_rows),
email_clean AS (SELECT * FROM email_rec WHERE engagement_id IS NOT NULL AND email_campaign_id IS NOT NULL AND event_ts IS NOT NULL),
email_ranked AS (
    SELECT *, row_number() OVER (PARTITION BY engagement_id ORDER BY landed_at DESC, source_file DESC, line_no DESC) AS rn
    FROM email_clean
), email_silver AS (
    SELECT r.engagement_id, r.email_campaign_id, r.visitor_id, r.event_type, r.event_ts, r.linked_ad_campaign_id, r.source_file, r.line_no, r.landed_at,
           coalesce(c.campaign_name, 'unattributed') AS campaign_name,
           coalesce(c.channel_type, 'unknown') AS channel_type,
           CAST(regexp_extract(r.source_file, 'dt=(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS _ingest_date
    FROM email_ranked r LEFT JOIN campaigns c ON r.linked_ad_campaign_id = c.campaign_id
    WHERE r.rn = 1
),
keys AS (
    SELECT report_date AS metric_date, campaign_id FROM ads_silver
    UNION SELECT CAST(timezone('UTC', event_ts) AS DATE), utm_campaign_id FROM web_silver
    UNION SELECT CAST(timezone('UTC', stage_change_ts) AS DATE), campaign_id FROM crm_silver
    UNION SELECT CAST(timezone('UTC', event_ts) AS DATE), linked_ad_campaign_id FROM email_silver
), a AS (
    SELECT report_date AS metric_date, campaign_id, CAST(sum(CAST(spend_usd AS DECIMAL(38,6))) AS DOUBLE) AS spend_usd, CAST(sum(clicks) AS BIGINT) AS clicks
    FROM ads_silver GROUP BY ALL
), w AS (
    SELECT CAST(timezone('UTC', event_ts) AS DATE) AS metric_date, utm_campaign_id AS campaign_id,
           count(DISTINCT visitor_id) AS visitors, count(*) FILTER (WHERE event_type = 'goal_completion') AS goal_completions
    FROM web_silver GROUP BY ALL
), c AS (
    SELECT CAST(timezone('UTC', stage_change_ts) AS DATE) AS metric_date, campaign_id,
           count(DISTINCT lead_id) FILTER (WHERE stage = 'new') AS new_leads,
           count(*) FILTER (WHERE stage = 'closed_won') AS deals_won,
           CAST(sum(CAST(deal_value_usd AS DECIMAL(38,6))) FILTER (WHERE stage = 'closed_won') AS DOUBLE) AS revenue_usd
    FROM crm_silver GROUP BY ALL
), e AS (
    SELECT CAST(timezone('UTC', event_ts) AS DATE) AS metric_date, linked_ad_campaign_id AS campaign_id,
           count(*) FILTER (WHERE event_type = 'click') AS email_clicks
    FROM email_silver GROUP BY ALL
)
SELECT k.metric_date, k.campaign_id, a.spend_usd, a.clicks,
       CAST(coalesce(w.visitors, 0) AS BIGINT) AS visitors, CAST(coalesce(w.goal_completions, 0) AS BIGINT) AS goal_completions,
       CAST(coalesce(c.new_leads, 0) AS BIGINT) AS new_leads, CAST(coalesce(c.deals_won, 0) AS BIGINT) AS deals_won,
       c.revenue_usd, CAST(coalesce(e.email_clicks, 0) AS BIGINT) AS email_clicks
FROM keys k
LEFT JOIN a ON a.metric_date = k.metric_date AND a.campaign_id = k.campaign_id
LEFT JOIN w ON w.metric_date = k.metric_date AND w.campaign_id = k.campaign_id
LEFT JOIN c ON c.metric_date = k.metric_date AND c.campaign_id = k.campaign_id
LEFT JOIN e ON e.metric_date = k.metric_date AND e.campaign_id = k.campaign_id
WHERE k.campaign_id IS NOT NULL AND k.campaign_id <> ''
