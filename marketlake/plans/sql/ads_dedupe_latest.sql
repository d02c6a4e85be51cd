-- Newest delivery of each ad_campaign_performance key.
WITH ads_rec AS (SELECT DISTINCT ON (source_file, line_no) campaign_id, channel, report_date, impressions, clicks, spend_usd, conversions, currency, source_file, line_no, landed_at FROM ad_performance),
ads_clean AS (SELECT * FROM ads_rec WHERE campaign_id IS NOT NULL AND channel IS NOT NULL AND report_date IS NOT NULL)
SELECT campaign_id, channel, report_date, impressions, clicks, spend_usd, conversions, currency, source_file, line_no, landed_at FROM ads_clean
QUALIFY row_number() OVER (PARTITION BY campaign_id, channel, report_date ORDER BY landed_at DESC, source_file DESC, line_no DESC) = 1
