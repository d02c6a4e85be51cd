-- Ad records kept by a 720-hour retention as of the latest ad landing; the newest record of a key always stays.
WITH ads_rec AS (SELECT DISTINCT ON (source_file, line_no) campaign_id, channel, report_date, impressions, clicks, spend_usd, conversions, currency, source_file, line_no, landed_at FROM ad_performance),
ads_clean AS (SELECT * FROM ads_rec WHERE campaign_id IS NOT NULL AND channel IS NOT NULL AND report_date IS NOT NULL),
span AS (SELECT epoch_us(min(landed_at)) AS lo, epoch_us(max(landed_at)) AS hi FROM ad_performance),
-- The standard snapshot time: halfway through the ad landing span; the later one is the last landing.
times AS (SELECT make_timestamptz((lo + hi) // 2) AS t1, make_timestamptz(hi) AS t2 FROM span)
SELECT campaign_id, channel, report_date, impressions, clicks, spend_usd, conversions, currency, source_file, line_no, landed_at
FROM ads_clean
QUALIFY coalesce(lead(landed_at) OVER (PARTITION BY campaign_id, channel, report_date ORDER BY landed_at, source_file, line_no)
                 < (SELECT t2 FROM times) - INTERVAL 720 HOUR, false) = false
