-- Row-level web extract with visitor and session ids replaced by salted SHA-256 (salt of the standard run).
WITH web_rec AS (SELECT DISTINCT ON (source_file, line_no) event_id, visitor_id, session_id, event_ts, event_type, page_url, utm_campaign_id, utm_channel, country_code, source_file, line_no, landed_at FROM web_events),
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
)
SELECT event_id,
       sha256('marketlake-extract-salt' || visitor_id) AS visitor_key,
       CASE WHEN session_id IS NOT NULL THEN sha256('marketlake-extract-salt' || session_id) END AS session_key,
       event_ts, event_type, page_url, utm_campaign_id, channel_type
FROM web_silver
