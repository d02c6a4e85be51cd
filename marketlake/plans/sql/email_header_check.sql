-- One row per landed email file: its header and whether it matches the registered one.
WITH lines AS (
    SELECT DISTINCT ON (source_file, line_no) source_file, line_no, line, landed_at FROM email_lines
)
SELECT source_file,
       max(CASE WHEN line_no = 1 THEN line END) AS header,
       coalesce(max(CASE WHEN line_no = 1 THEN line END)
                = 'engagement_id,email_campaign_id,visitor_id,event_type,event_ts,linked_ad_campaign_id', false) AS accepted,
       CAST(count(*) FILTER (WHERE line_no > 1 AND line <> '') AS BIGINT) AS data_lines,
       max(landed_at) AS landed_at
FROM lines GROUP BY source_file
