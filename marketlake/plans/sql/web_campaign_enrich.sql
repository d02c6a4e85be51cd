-- Campaign name and channel type for every clean web record.
WITH web_rec AS (SELECT DISTINCT ON (source_file, line_no) event_id, visitor_id, session_id, event_ts, event_type, page_url, utm_campaign_id, utm_channel, country_code, source_file, line_no, landed_at FROM web_events),
web_clean AS (SELECT * FROM web_rec WHERE event_id IS NOT NULL AND visitor_id IS NOT NULL AND event_ts IS NOT NULL)
SELECT w.event_id, w.source_file, w.line_no, w.utm_campaign_id,
       coalesce(c.campaign_name, 'unattributed') AS campaign_name, coalesce(c.channel_type, 'unknown') AS channel_type
FROM web_clean w LEFT JOIN campaigns c ON w.utm_campaign_id = c.campaign_id
