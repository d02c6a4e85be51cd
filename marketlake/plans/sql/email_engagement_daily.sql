-- Daily email campaign engagement counts and rates.
WITH email_src AS (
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
counts AS (
    SELECT CAST(timezone('UTC', event_ts) AS DATE) AS metric_date, email_campaign_id,
           CAST(nullif(count(*) FILTER (WHERE event_type = 'send'), 0) AS BIGINT) AS send, CAST(nullif(count(*) FILTER (WHERE event_type = 'open'), 0) AS BIGINT) AS open, CAST(nullif(count(*) FILTER (WHERE event_type = 'click'), 0) AS BIGINT) AS click,
           CAST(nullif(count(*) FILTER (WHERE event_type = 'unsubscribe'), 0) AS BIGINT) AS unsubscribe, CAST(nullif(count(*) FILTER (WHERE event_type = 'bounce'), 0) AS BIGINT) AS bounce
    FROM email_silver GROUP BY ALL
)
SELECT email_campaign_id, send, open, click, unsubscribe, bounce,
       CAST(round(CAST(CAST(open / greatest(coalesce(send, 1), 1) AS VARCHAR) AS DECIMAL(38,20)), 5) AS DOUBLE) AS open_rate,
       CAST(round(CAST(CAST(click / greatest(coalesce(open, 1), 1) AS VARCHAR) AS DECIMAL(38,20)), 5) AS DOUBLE) AS click_through_rate,
       CAST(round(CAST(CAST(unsubscribe / greatest(coalesce(send, 1), 1) AS VARCHAR) AS DECIMAL(38,20)), 5) AS DOUBLE) AS unsubscribe_rate,
       metric_date
FROM counts
