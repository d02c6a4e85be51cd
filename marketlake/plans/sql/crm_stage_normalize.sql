-- Legacy CRM rows with the stage code mapped and the note trimmed.
WITH norm AS (
    SELECT *, CASE upper(regexp_replace(stage_code, '^\s+|\s+$', '', 'g'))
                  WHEN 'NEW' THEN 'new' WHEN 'MQL' THEN 'mql' WHEN 'SQL' THEN 'sql'
                  WHEN 'OPP' THEN 'opportunity' WHEN 'WON' THEN 'closed_won' WHEN 'LOST' THEN 'closed_lost' END AS stage
    FROM crm_extract
)
SELECT lead_id, stage_code, stage_change_ts, campaign_id, deal_value_usd, owner_region,
       regexp_replace(lead_note, '^\s+|\s+$', '', 'g') AS lead_note, last_updated_ts, cdc_flag, stage
FROM norm
