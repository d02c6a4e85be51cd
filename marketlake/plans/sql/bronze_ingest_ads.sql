-- Bronze ad_campaign_performance rows of every landing day, without the open load time.
WITH ads_rec AS (SELECT DISTINCT ON (source_file, line_no) campaign_id, channel, report_date, impressions, clicks, spend_usd, conversions, currency, source_file, line_no, landed_at FROM ad_performance),
ads_clean AS (SELECT * FROM ads_rec WHERE campaign_id IS NOT NULL AND channel IS NOT NULL AND report_date IS NOT NULL)
SELECT campaign_id, channel, report_date, impressions, clicks, spend_usd, conversions, currency, source_file, line_no, landed_at, CAST(regexp_extract(source_file, 'dt=(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS _ingest_date,
       'ad_campaign_performance-' || strftime(CAST(regexp_extract(source_file, 'dt=(\d{4}-\d{2}-\d{2})', 1) AS DATE), '%Y-%m-%d') AS _pipeline_run_id
FROM ads_clean
