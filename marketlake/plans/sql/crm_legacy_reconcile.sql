-- Legacy stage history against silver CRM per day and stage.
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
),
crm_rec AS (SELECT DISTINCT ON (source_file, line_no) lead_id, opportunity_id, campaign_id, stage, stage_change_ts, deal_value_usd, owner_region, source_file, line_no, landed_at FROM crm_stage_changes),
crm_clean AS (SELECT * FROM crm_rec WHERE lead_id IS NOT NULL AND stage IS NOT NULL AND stage_change_ts IS NOT NULL),
crm_ranked AS (
    SELECT *, row_number() OVER (PARTITION BY lead_id, stage, stage_change_ts ORDER BY landed_at DESC, source_file DESC, line_no DESC) AS rn
    FROM crm_clean
), crm_silver AS (
    SELECT r.lead_id, r.opportunity_id, r.campaign_id, r.stage, r.stage_change_ts, r.deal_value_usd, r.owner_region, r.source_file, r.line_no, r.landed_at,
           coalesce(c.campaign_name, 'unattributed') AS campaign_name,
           coalesce(c.channel_type, 'unknown') AS channel_type,
           CAST(regexp_extract(r.source_file, 'dt=(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS _ingest_date
    FROM crm_ranked r LEFT JOIN campaigns c ON r.campaign_id = c.campaign_id
    WHERE r.rn = 1
),
both_sides AS (
    SELECT true AS legacy, lead_id, stage, stage_change_ts, deal_value_usd FROM applied
    UNION ALL
    SELECT false, lead_id, stage, stage_change_ts, deal_value_usd FROM crm_silver
), agg AS (
    SELECT CAST(timezone('UTC', stage_change_ts) AS DATE) AS metric_date, stage,
           CAST(count(DISTINCT lead_id) FILTER (WHERE legacy) AS BIGINT) AS legacy_leads,
           CAST(count(DISTINCT lead_id) FILTER (WHERE NOT legacy) AS BIGINT) AS new_leads,
           CAST(sum(CAST(deal_value_usd AS DECIMAL(38,6))) FILTER (WHERE legacy) AS DOUBLE) AS legacy_value,
           CAST(sum(CAST(deal_value_usd AS DECIMAL(38,6))) FILTER (WHERE NOT legacy) AS DOUBLE) AS new_value
    FROM both_sides GROUP BY ALL
)
SELECT *, legacy_leads = new_leads AND coalesce((legacy_value IS NULL AND new_value IS NULL)
          OR abs(legacy_value - new_value) < 0.005, false) AS matched
FROM agg
