-- Bronze web_analytics_events rows of every landing day, without the open load time.
WITH web_rec AS (SELECT DISTINCT ON (source_file, line_no) event_id, visitor_id, session_id, event_ts, event_type, page_url, utm_campaign_id, utm_channel, country_code, source_file, line_no, landed_at FROM web_events),
web_clean AS (SELECT * FROM web_rec WHERE event_id IS NOT NULL AND visitor_id IS NOT NULL AND event_ts IS NOT NULL)
SELECT event_id, visitor_id, session_id, event_ts, event_type, page_url, utm_campaign_id, utm_channel, country_code, source_file, line_no, landed_at, CAST(regexp_extract(source_file, 'dt=(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS _ingest_date,
       'web_analytics_events-' || strftime(CAST(regexp_extract(source_file, 'dt=(\d{4}-\d{2}-\d{2})', 1) AS DATE), '%Y-%m-%d') AS _pipeline_run_id
FROM web_clean
