-- Bronze crm_leads_opportunities rows of every landing day, without the open load time.
WITH crm_rec AS (SELECT DISTINCT ON (source_file, line_no) lead_id, opportunity_id, campaign_id, stage, stage_change_ts, deal_value_usd, owner_region, source_file, line_no, landed_at FROM crm_stage_changes),
crm_clean AS (SELECT * FROM crm_rec WHERE lead_id IS NOT NULL AND stage IS NOT NULL AND stage_change_ts IS NOT NULL)
SELECT lead_id, opportunity_id, campaign_id, stage, stage_change_ts, deal_value_usd, owner_region, source_file, line_no, landed_at, CAST(regexp_extract(source_file, 'dt=(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS _ingest_date,
       'crm_leads_opportunities-' || strftime(CAST(regexp_extract(source_file, 'dt=(\d{4}-\d{2}-\d{2})', 1) AS DATE), '%Y-%m-%d') AS _pipeline_run_id
FROM crm_clean
