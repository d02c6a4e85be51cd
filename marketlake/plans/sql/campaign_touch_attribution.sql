-- Goals credited to the campaigns of the 168 hours before, beside the ad platforms' own conversions.
WITH web AS (
    SELECT event_id, visitor_id, event_ts, event_type, utm_campaign_id FROM web_events
    WHERE event_id IS NOT NULL AND visitor_id IS NOT NULL AND event_ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY landed_at DESC, source_file DESC, line_no DESC) = 1
), ads AS (
    SELECT campaign_id, report_date, conversions FROM ad_performance
    WHERE campaign_id IS NOT NULL AND channel IS NOT NULL AND report_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY campaign_id, channel, report_date ORDER BY landed_at DESC, source_file DESC, line_no DESC) = 1
), goals AS (
    SELECT event_id AS goal, visitor_id, event_ts AS goal_ts, CAST(timezone('UTC', event_ts) AS DATE) AS metric_date
    FROM web WHERE event_type = 'goal_completion'
), touches AS (
    SELECT goal, metric_date, t.utm_campaign_id AS campaign_id,
           row_number() OVER (PARTITION BY goal ORDER BY t.event_ts, t.event_id) AS place,
           row_number() OVER (PARTITION BY goal ORDER BY t.event_ts DESC, t.event_id DESC) AS place_from_end
    FROM goals g LEFT JOIN web t ON t.visitor_id = g.visitor_id AND t.utm_campaign_id <> ''
        AND t.event_ts <= g.goal_ts AND t.event_ts >= g.goal_ts - INTERVAL 168 HOURS
), shares AS (
    SELECT goal, metric_date, campaign_id, 1.0 / count(*) OVER (PARTITION BY goal) AS share
    FROM (SELECT DISTINCT goal, metric_date, campaign_id FROM touches)
), credits AS (
    SELECT metric_date, campaign_id, 1 AS first_touch, 0 AS last_touch, 0.0 AS shared_credit, NULL AS ad_conversions FROM touches WHERE place = 1
    UNION ALL SELECT metric_date, campaign_id, 0, 1, 0.0, NULL FROM touches WHERE place_from_end = 1
    UNION ALL SELECT metric_date, campaign_id, 0, 0, share, NULL FROM shares
    UNION ALL SELECT report_date, campaign_id, 0, 0, 0.0, conversions FROM ads
)
SELECT metric_date, coalesce(campaign_id, 'unattributed') AS campaign_id, CAST(sum(first_touch) AS BIGINT) AS first_touch,
       CAST(sum(last_touch) AS BIGINT) AS last_touch, CAST(sum(shared_credit) AS DOUBLE) AS shared_credit, CAST(sum(ad_conversions) AS BIGINT) AS ad_conversions
FROM credits GROUP BY 1, 2
