-- Freshness of the web feed as of its latest landing: newest clean event landed by then, its lag in hours, and the alert.
WITH clean AS (
WITH web_rec AS (SELECT DISTINCT ON (source_file, line_no) event_id, visitor_id, session_id, event_ts, event_type, page_url, utm_campaign_id, utm_channel, country_code, source_file, line_no, landed_at FROM web_events),
web_clean AS (SELECT * FROM web_rec WHERE event_id IS NOT NULL AND visitor_id IS NOT NULL AND event_ts IS NOT NULL)
SELECT event_id, visitor_id, session_id, event_ts, event_type, page_url, utm_campaign_id, utm_channel, country_code, source_file, line_no, landed_at, CAST(regexp_extract(source_file, 'dt=(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS _ingest_date,
       'web_analytics_events-' || strftime(CAST(regexp_extract(source_file, 'dt=(\d{4}-\d{2}-\d{2})', 1) AS DATE), '%Y-%m-%d') AS _pipeline_run_id
FROM web_clean
),
clock AS (SELECT max(landed_at) AS as_of FROM web_events),
newest AS (SELECT max(event_ts) AS max_event_ts FROM clean WHERE landed_at <= (SELECT as_of FROM clock))
SELECT (SELECT as_of FROM clock) AS as_of, max_event_ts,
       (epoch_us((SELECT as_of FROM clock)) - epoch_us(max_event_ts)) / 3600000000.0 AS lag_hours,
       coalesce((epoch_us((SELECT as_of FROM clock)) - epoch_us(max_event_ts)) / 3600000000.0 > 3, true) AS alert
FROM newest
