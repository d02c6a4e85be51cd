-- Newest delivery of each web_analytics_events key.
WITH web_rec AS (SELECT DISTINCT ON (source_file, line_no) event_id, visitor_id, session_id, event_ts, event_type, page_url, utm_campaign_id, utm_channel, country_code, source_file, line_no, landed_at FROM web_events),
web_clean AS (SELECT * FROM web_rec WHERE event_id IS NOT NULL AND visitor_id IS NOT NULL AND event_ts IS NOT NULL)
SELECT event_id, visitor_id, session_id, event_ts, event_type, page_url, utm_campaign_id, utm_channel, country_code, source_file, line_no, landed_at FROM web_clean
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY landed_at DESC, source_file DESC, line_no DESC) = 1
