-- Clean CRM records whose stage is not one of the six known stages.
WITH crm_rec AS (SELECT DISTINCT ON (source_file, line_no) lead_id, opportunity_id, campaign_id, stage, stage_change_ts, deal_value_usd, owner_region, source_file, line_no, landed_at FROM crm_stage_changes),
crm_clean AS (SELECT * FROM crm_rec WHERE lead_id IS NOT NULL AND stage IS NOT NULL AND stage_change_ts IS NOT NULL)
SELECT lead_id, stage, stage_change_ts, source_file, line_no, 'allowed_values' AS rule
FROM crm_clean WHERE stage NOT IN ('new', 'mql', 'sql', 'opportunity', 'closed_won', 'closed_lost')
