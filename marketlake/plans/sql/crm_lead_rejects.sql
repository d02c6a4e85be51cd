-- Legacy CRM rows without a lead id or with an unknown stage code.
WITH norm AS (
    SELECT *, CASE upper(regexp_replace(stage_code, '^\s+|\s+$', '', 'g'))
                  WHEN 'NEW' THEN 'new' WHEN 'MQL' THEN 'mql' WHEN 'SQL' THEN 'sql'
                  WHEN 'OPP' THEN 'opportunity' WHEN 'WON' THEN 'closed_won' WHEN 'LOST' THEN 'closed_lost' END AS stage
    FROM crm_extract
)
SELECT lead_id, stage_code, stage_change_ts, last_updated_ts, cdc_flag,
       CASE WHEN lead_id IS NULL THEN 'null_lead_id' ELSE 'unknown_stage' END AS reject_reason
FROM norm WHERE lead_id IS NULL OR stage IS NULL
