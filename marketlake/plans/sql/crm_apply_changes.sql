-- Legacy CRM inserts and updates applied to the stage history.
WITH norm AS (
    SELECT *, CASE upper(regexp_replace(stage_code, '^\s+|\s+$', '', 'g'))
                  WHEN 'NEW' THEN 'new' WHEN 'MQL' THEN 'mql' WHEN 'SQL' THEN 'sql'
                  WHEN 'OPP' THEN 'opportunity' WHEN 'WON' THEN 'closed_won' WHEN 'LOST' THEN 'closed_lost' END AS stage
    FROM crm_extract
),
applied AS (
    SELECT lead_id, stage, stage_change_ts, campaign_id, deal_value_usd, owner_region,
           regexp_replace(lead_note, '^\s+|\s+$', '', 'g') AS lead_note, last_updated_ts
    FROM norm WHERE lead_id IS NOT NULL AND stage IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY lead_id, stage, stage_change_ts ORDER BY last_updated_ts DESC NULLS LAST,
        (cdc_flag = 'U') DESC NULLS LAST, deal_value_usd DESC NULLS LAST,
        regexp_replace(lead_note, '^\s+|\s+$', '', 'g') DESC NULLS LAST, campaign_id DESC NULLS LAST, owner_region DESC NULLS LAST) = 1
)
SELECT * FROM applied
