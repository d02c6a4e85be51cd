-- Violations per catalog rule, zero counts included.
WITH ads_rec AS (SELECT DISTINCT ON (source_file, line_no) campaign_id, channel, report_date, impressions, clicks, spend_usd, conversions, currency, source_file, line_no, landed_at FROM ad_performance),
web_rec AS (SELECT DISTINCT ON (source_file, line_no) event_id, visitor_id, session_id, event_ts, event_type, page_url, utm_campaign_id, utm_channel, country_code, source_file, line_no, landed_at FROM web_events),
crm_rec AS (SELECT DISTINCT ON (source_file, line_no) lead_id, opportunity_id, campaign_id, stage, stage_change_ts, deal_value_usd, owner_region, source_file, line_no, landed_at FROM crm_stage_changes),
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
orphans AS (
    SELECT campaign_id, CAST(count(*) AS BIGINT) AS records, CAST(count(DISTINCT lead_id) AS BIGINT) AS leads,
           'referential_integrity' AS rule
    FROM (SELECT * FROM crm_rec WHERE lead_id IS NOT NULL AND stage IS NOT NULL AND stage_change_ts IS NOT NULL) WHERE campaign_id IS NOT NULL AND campaign_id NOT IN (SELECT campaign_id FROM campaigns)
    GROUP BY campaign_id
)
SELECT 'ad_campaign_performance' AS source, 'not_null' AS rule, 'quarantine' AS action,
       CAST(count(*) FILTER (WHERE campaign_id IS NULL OR channel IS NULL OR report_date IS NULL) AS BIGINT) AS violations FROM ads_rec
UNION ALL
SELECT 'ad_campaign_performance', 'uniqueness', 'dedupe_keep_latest',
       CAST(count(*) - count(DISTINCT (campaign_id, channel, report_date)) AS BIGINT)
FROM ads_rec WHERE campaign_id IS NOT NULL AND channel IS NOT NULL AND report_date IS NOT NULL
UNION ALL
SELECT 'ad_campaign_performance', 'range_check', 'flag',
       CAST(count(*) FILTER (WHERE spend_usd < 0 OR spend_usd > 1000000) AS BIGINT)
FROM ads_rec WHERE campaign_id IS NOT NULL AND channel IS NOT NULL AND report_date IS NOT NULL
UNION ALL
SELECT 'web_analytics_events', 'not_null', 'quarantine',
       CAST(count(*) FILTER (WHERE event_id IS NULL OR visitor_id IS NULL OR event_ts IS NULL) AS BIGINT) FROM web_rec
UNION ALL
SELECT 'web_analytics_events', 'uniqueness', 'dedupe_keep_latest', CAST(count(*) - count(DISTINCT event_id) AS BIGINT)
FROM web_rec WHERE event_id IS NOT NULL AND visitor_id IS NOT NULL AND event_ts IS NOT NULL
UNION ALL
SELECT 'crm_leads_opportunities', 'not_null', 'quarantine',
       CAST(count(*) FILTER (WHERE lead_id IS NULL OR stage IS NULL OR stage_change_ts IS NULL) AS BIGINT) FROM crm_rec
UNION ALL
SELECT 'crm_leads_opportunities', 'allowed_values', 'flag',
       CAST(count(*) FILTER (WHERE stage NOT IN ('new', 'mql', 'sql', 'opportunity', 'closed_won', 'closed_lost')) AS BIGINT)
FROM crm_rec WHERE lead_id IS NOT NULL AND stage IS NOT NULL AND stage_change_ts IS NOT NULL
UNION ALL
SELECT 'crm_leads_opportunities', 'referential_integrity', 'flag', CAST(coalesce(sum(records), 0) AS BIGINT) FROM orphans
UNION ALL
SELECT 'email_campaign_engagement', 'not_null', 'quarantine',
       CAST(count(*) FILTER (WHERE engagement_id IS NULL OR email_campaign_id IS NULL OR event_ts IS NULL) AS BIGINT) FROM email_rows
UNION ALL
SELECT 'email_campaign_engagement', 'allowed_values', 'flag',
       CAST(count(*) FILTER (WHERE event_type NOT IN ('send', 'open', 'click', 'unsubscribe', 'bounce')) AS BIGINT)
FROM email_rows WHERE engagement_id IS NOT NULL AND email_campaign_id IS NOT NULL AND event_ts IS NOT NULL
