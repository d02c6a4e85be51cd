-- Email data lines that cannot be loaded, with the reason.
WITH lines AS (
    SELECT DISTINCT ON (source_file, line_no) source_file, line_no, line, landed_at FROM email_lines
), files AS (
    SELECT source_file,
           coalesce(max(CASE WHEN line_no = 1 THEN line END)
                    = 'engagement_id,email_campaign_id,visitor_id,event_type,event_ts,linked_ad_campaign_id', false) AS accepted
    FROM lines GROUP BY source_file
), data AS (
    SELECT l.source_file, l.line_no, l.line, f.accepted, string_split(l.line, ',') AS parts
    FROM lines l JOIN files f USING (source_file)
    WHERE l.line_no > 1 AND l.line <> ''
), fields AS (
    SELECT *, len(parts) AS n, nullif(regexp_replace(parts[5], '^"(.*)"$', '\1'), '') AS ts_text FROM data
), verdict AS (
    SELECT source_file, line_no, line,
           CASE WHEN NOT accepted THEN 'header_mismatch'
                WHEN n <> 6 THEN 'field_count'
                WHEN ts_text IS NOT NULL AND (NOT regexp_full_match(ts_text, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                     OR try_strptime(ts_text, '%Y-%m-%d %H:%M:%S') IS NULL) THEN 'bad_timestamp' END AS reason
    FROM fields
)
SELECT source_file, line_no, line, reason FROM verdict WHERE reason IS NOT NULL
