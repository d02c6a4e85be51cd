-- Typed rows of every well-formed data line of an accepted email CSV file.
WITH lines AS (
    SELECT DISTINCT ON (source_file, line_no) source_file, line_no, line, landed_at FROM email_lines
), files AS (
    SELECT source_file,
           coalesce(max(CASE WHEN line_no = 1 THEN line END)
                    = 'engagement_id,email_campaign_id,visitor_id,event_type,event_ts,linked_ad_campaign_id', false) AS accepted
    FROM lines GROUP BY source_file
), data AS (
    SELECT l.source_file, l.line_no, l.line, l.landed_at, f.accepted, string_split(l.line, ',') AS parts
    FROM lines l JOIN files f USING (source_file)
    WHERE l.line_no > 1 AND l.line <> ''
), fields AS (
    SELECT *, len(parts) AS n,
           nullif(regexp_replace(parts[1], '^"(.*)"$', '\1'), '') AS engagement_id,
           nullif(regexp_replace(parts[2], '^"(.*)"$', '\1'), '') AS email_campaign_id,
           nullif(regexp_replace(parts[3], '^"(.*)"$', '\1'), '') AS visitor_id,
           nullif(regexp_replace(parts[4], '^"(.*)"$', '\1'), '') AS event_type,
           nullif(regexp_replace(parts[5], '^"(.*)"$', '\1'), '') AS ts_text,
           nullif(regexp_replace(parts[6], '^"(.*)"$', '\1'), '') AS linked_ad_campaign_id
    FROM data
), typed AS (
    SELECT *, CASE WHEN regexp_full_match(ts_text, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                   THEN timezone('UTC', try_strptime(ts_text, '%Y-%m-%d %H:%M:%S')) END AS event_ts
    FROM fields
)
SELECT engagement_id, email_campaign_id, visitor_id, event_type, event_ts, linked_ad_campaign_id,
       source_file, line_no, landed_at
FROM typed
WHERE accepted AND n = 6 AND (ts_text IS NULL OR event_ts IS NOT NULL)
