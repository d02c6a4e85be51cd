-- Business dates each feed's landing day touches.
WITH ads_rec AS (SELECT DISTINCT ON (source_file, line_no) campaign_id, channel, report_date, impressions, clicks, spend_usd, conversions, currency, source_file, line_no, landed_at FROM ad_performance),
ads_clean AS (SELECT * FROM ads_rec WHERE campaign_id IS NOT NULL AND channel IS NOT NULL AND report_date IS NOT NULL),
web_rec AS (SELECT DISTINCT ON (source_file, line_no) event_id, visitor_id, session_id, event_ts, event_type, page_url, utm_campaign_id, utm_channel, country_code, source_file, line_no, landed_at FROM web_events),
web_clean AS (SELECT * FROM web_rec WHERE event_id IS NOT NULL AND visitor_id IS NOT NULL AND event_ts IS NOT NULL),
crm_rec AS (SELECT DISTINCT ON (source_file, line_no) lead_id, opportunity_id, campaign_id, stage, stage_change_ts, deal_value_usd, owner_region, source_file, line_no, landed_at FROM crm_stage_changes),
crm_clean AS (SELECT * FROM crm_rec WHERE lead_id IS NOT NULL AND stage IS NOT NULL AND stage_change_ts IS NOT NULL),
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
email_clean AS (SELECT * FROM email_rec WHERE engagement_id IS NOT NULL AND email_campaign_id IS NOT NULL AND event_ts IS NOT NULL)
SELECT 'ad_campaign_performance' AS source, CAST(regexp_extract(source_file, 'dt=(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS ingest_date, report_date AS business_date,
       CAST(count(*) AS BIGINT) AS records,
       CAST(date_diff('day', report_date, CAST(regexp_extract(source_file, 'dt=(\d{4}-\d{2}-\d{2})', 1) AS DATE)) AS INTEGER) AS days_late
FROM ads_clean GROUP BY ALL
UNION ALL
SELECT 'web_analytics_events' AS source, CAST(regexp_extract(source_file, 'dt=(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS ingest_date, CAST(timezone('UTC', event_ts) AS DATE) AS business_date,
       CAST(count(*) AS BIGINT) AS records,
       CAST(date_diff('day', CAST(timezone('UTC', event_ts) AS DATE), CAST(regexp_extract(source_file, 'dt=(\d{4}-\d{2}-\d{2})', 1) AS DATE)) AS INTEGER) AS days_late
FROM web_clean GROUP BY ALL
UNION ALL
SELECT 'crm_leads_opportunities' AS source, CAST(regexp_extract(source_file, 'dt=(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS ingest_date, CAST(timezone('UTC', stage_change_ts) AS DATE) AS business_date,
       CAST(count(*) AS BIGINT) AS records,
       CAST(date_diff('day', CAST(timezone('UTC', stage_change_ts) AS DATE), CAST(regexp_extract(source_file, 'dt=(\d{4}-\d{2}-\d{2})', 1) AS DATE)) AS INTEGER) AS days_late
FROM crm_clean GROUP BY ALL
UNION ALL
SELECT 'email_campaign_engagement' AS source, CAST(regexp_extract(source_file, 'dt=(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS ingest_date, CAST(timezone('UTC', event_ts) AS DATE) AS business_date,
       CAST(count(*) AS BIGINT) AS records,
       CAST(date_diff('day', CAST(timezone('UTC', event_ts) AS DATE), CAST(regexp_extract(source_file, 'dt=(\d{4}-\d{2}-\d{2})', 1) AS DATE)) AS INTEGER) AS days_late
FROM email_clean GROUP BY ALL
