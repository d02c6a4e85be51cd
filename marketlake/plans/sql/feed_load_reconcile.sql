-- Every landed record accounted for from source to silver per feed and landing day.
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
email_days AS (
    SELECT DISTINCT CAST(regexp_extract(source_file, 'dt=(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS ingest_date FROM email_src
), email_counts AS (
    SELECT CAST(regexp_extract(source_file, 'dt=(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS ingest_date,
           count(*) FILTER (WHERE accepted AND n = 6 AND (ts_text IS NULL OR event_ts IS NOT NULL)) AS rows_in,
           count(*) FILTER (WHERE accepted AND n = 6 AND (ts_text IS NULL OR event_ts IS NOT NULL)
                            AND (engagement_id IS NULL OR email_campaign_id IS NULL OR event_ts IS NULL)) AS rows_quarantined,
           count(*) FILTER (WHERE NOT (accepted AND n = 6 AND (ts_text IS NULL OR event_ts IS NOT NULL))) AS malformed
    FROM email_typed GROUP BY ALL
), email_metrics AS (
    SELECT 'bronze' AS stage, 'email_campaign_engagement' AS source, d.ingest_date,
           CAST(coalesce(rows_in, 0) AS BIGINT) AS rows_in,
           CAST(coalesce(rows_in, 0) - coalesce(rows_quarantined, 0) AS BIGINT) AS rows_clean,
           CAST(coalesce(rows_quarantined, 0) AS BIGINT) AS rows_quarantined,
           CAST(coalesce(malformed, 0) AS BIGINT) AS malformed
    FROM email_days d LEFT JOIN email_counts c USING (ingest_date)
),
ads_surv AS (
    SELECT CAST(regexp_extract(source_file, 'dt=(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS ingest_date,
           count(*) FILTER (WHERE rn > 1) AS superseded, count(*) FILTER (WHERE rn = 1) AS surviving
    FROM (SELECT source_file, row_number() OVER (PARTITION BY campaign_id, channel, report_date ORDER BY landed_at DESC, source_file DESC, line_no DESC) AS rn
          FROM ads_rec WHERE campaign_id IS NOT NULL AND channel IS NOT NULL AND report_date IS NOT NULL)
    GROUP BY ALL
),
web_surv AS (
    SELECT CAST(regexp_extract(source_file, 'dt=(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS ingest_date,
           count(*) FILTER (WHERE rn > 1) AS superseded, count(*) FILTER (WHERE rn = 1) AS surviving
    FROM (SELECT source_file, row_number() OVER (PARTITION BY event_id ORDER BY landed_at DESC, source_file DESC, line_no DESC) AS rn
          FROM web_rec WHERE event_id IS NOT NULL AND visitor_id IS NOT NULL AND event_ts IS NOT NULL)
    GROUP BY ALL
),
crm_surv AS (
    SELECT CAST(regexp_extract(source_file, 'dt=(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS ingest_date,
           count(*) FILTER (WHERE rn > 1) AS superseded, count(*) FILTER (WHERE rn = 1) AS surviving
    FROM (SELECT source_file, row_number() OVER (PARTITION BY lead_id, stage, stage_change_ts ORDER BY landed_at DESC, source_file DESC, line_no DESC) AS rn
          FROM crm_rec WHERE lead_id IS NOT NULL AND stage IS NOT NULL AND stage_change_ts IS NOT NULL)
    GROUP BY ALL
),
email_surv AS (
    SELECT CAST(regexp_extract(source_file, 'dt=(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS ingest_date,
           count(*) FILTER (WHERE rn > 1) AS superseded, count(*) FILTER (WHERE rn = 1) AS surviving
    FROM (SELECT source_file, row_number() OVER (PARTITION BY engagement_id ORDER BY landed_at DESC, source_file DESC, line_no DESC) AS rn
          FROM email_rows WHERE engagement_id IS NOT NULL AND email_campaign_id IS NOT NULL AND event_ts IS NOT NULL)
    GROUP BY ALL
),
metrics AS (
SELECT 'bronze' AS stage, 'ad_campaign_performance' AS source, CAST(regexp_extract(source_file, 'dt=(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS ingest_date,
       CAST(count(*) AS BIGINT) AS rows_in,
       CAST(count(*) FILTER (WHERE NOT (campaign_id IS NULL OR channel IS NULL OR report_date IS NULL)) AS BIGINT) AS rows_clean,
       CAST(count(*) FILTER (WHERE campaign_id IS NULL OR channel IS NULL OR report_date IS NULL) AS BIGINT) AS rows_quarantined,
       CAST(0 AS BIGINT) AS malformed
FROM ads_rec GROUP BY ALL
UNION ALL
SELECT 'bronze' AS stage, 'web_analytics_events' AS source, CAST(regexp_extract(source_file, 'dt=(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS ingest_date,
       CAST(count(*) AS BIGINT) AS rows_in,
       CAST(count(*) FILTER (WHERE NOT (event_id IS NULL OR visitor_id IS NULL OR event_ts IS NULL)) AS BIGINT) AS rows_clean,
       CAST(count(*) FILTER (WHERE event_id IS NULL OR visitor_id IS NULL OR event_ts IS NULL) AS BIGINT) AS rows_quarantined,
       CAST(0 AS BIGINT) AS malformed
FROM web_rec GROUP BY ALL
UNION ALL
SELECT 'bronze' AS stage, 'crm_leads_opportunities' AS source, CAST(regexp_extract(source_file, 'dt=(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS ingest_date,
       CAST(count(*) AS BIGINT) AS rows_in,
       CAST(count(*) FILTER (WHERE NOT (lead_id IS NULL OR stage IS NULL OR stage_change_ts IS NULL)) AS BIGINT) AS rows_clean,
       CAST(count(*) FILTER (WHERE lead_id IS NULL OR stage IS NULL OR stage_change_ts IS NULL) AS BIGINT) AS rows_quarantined,
       CAST(0 AS BIGINT) AS malformed
FROM crm_rec GROUP BY ALL
UNION ALL
SELECT * FROM email_metrics
),
surv AS (SELECT 'ad_campaign_performance' AS source, * FROM ads_surv UNION ALL SELECT 'web_analytics_events' AS source, * FROM web_surv UNION ALL SELECT 'crm_leads_opportunities' AS source, * FROM crm_surv UNION ALL SELECT 'email_campaign_engagement' AS source, * FROM email_surv)
SELECT m.source, m.ingest_date, CAST(m.rows_in + m.malformed AS BIGINT) AS records, m.malformed,
       m.rows_quarantined AS quarantined, CAST(coalesce(s.superseded, 0) AS BIGINT) AS superseded,
       CAST(coalesce(s.surviving, 0) AS BIGINT) AS surviving,
       (m.rows_in + m.malformed) = m.malformed + m.rows_quarantined + coalesce(s.superseded, 0) + coalesce(s.surviving, 0) AS balanced
FROM metrics m LEFT JOIN surv s USING (source, ingest_date)
