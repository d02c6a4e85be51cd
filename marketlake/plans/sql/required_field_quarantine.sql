-- Records of every feed quarantined for a missing required field.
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
email_rec AS (SELECT * FROM email_rows)
SELECT 'ad_campaign_performance' AS source, source_file, line_no, 'missing_required_field' AS _quarantine_reason,
       rtrim(CASE WHEN campaign_id IS NULL THEN 'campaign_id,' ELSE '' END || CASE WHEN channel IS NULL THEN 'channel,' ELSE '' END || CASE WHEN report_date IS NULL THEN 'report_date,' ELSE '' END, ',') AS missing_columns
FROM ads_rec WHERE campaign_id IS NULL OR channel IS NULL OR report_date IS NULL
UNION ALL
SELECT 'web_analytics_events' AS source, source_file, line_no, 'missing_required_field' AS _quarantine_reason,
       rtrim(CASE WHEN event_id IS NULL THEN 'event_id,' ELSE '' END || CASE WHEN visitor_id IS NULL THEN 'visitor_id,' ELSE '' END || CASE WHEN event_ts IS NULL THEN 'event_ts,' ELSE '' END, ',') AS missing_columns
FROM web_rec WHERE event_id IS NULL OR visitor_id IS NULL OR event_ts IS NULL
UNION ALL
SELECT 'crm_leads_opportunities' AS source, source_file, line_no, 'missing_required_field' AS _quarantine_reason,
       rtrim(CASE WHEN lead_id IS NULL THEN 'lead_id,' ELSE '' END || CASE WHEN stage IS NULL THEN 'stage,' ELSE '' END || CASE WHEN stage_change_ts IS NULL THEN 'stage_change_ts,' ELSE '' END, ',') AS missing_columns
FROM crm_rec WHERE lead_id IS NULL OR stage IS NULL OR stage_change_ts IS NULL
UNION ALL
SELECT 'email_campaign_engagement' AS source, source_file, line_no, 'missing_required_field' AS _quarantine_reason,
       rtrim(CASE WHEN engagement_id IS NULL THEN 'engagement_id,' ELSE '' END || CASE WHEN email_campaign_id IS NULL THEN 'email_campaign_id,' ELSE '' END || CASE WHEN event_ts IS NULL THEN 'event_ts,' ELSE '' END, ',') AS missing_columns
FROM email_rec WHERE engagement_id IS NULL OR email_campaign_id IS NULL OR event_ts IS NULL
