-- Clean ad records with spend outside 0 to 1,000,000.
WITH ads_rec AS (SELECT DISTINCT ON (source_file, line_no) campaign_id, channel, report_date, impressions, clicks, spend_usd, conversions, currency, source_file, line_no, landed_at FROM ad_performance),
ads_clean AS (SELECT * FROM ads_rec WHERE campaign_id IS NOT NULL AND channel IS NOT NULL AND report_date IS NOT NULL)
SELECT campaign_id, channel, report_date, spend_usd, source_file, line_no, 'range_check' AS rule
FROM ads_clean WHERE spend_usd < 0 OR spend_usd > 1000000
