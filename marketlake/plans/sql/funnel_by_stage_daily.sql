-- Distinct leads entering each funnel stage per day.
WITH crm_rec AS (SELECT DISTINCT ON (source_file, line_no) lead_id, opportunity_id, campaign_id, stage, stage_change_ts, deal_value_usd, owner_region, source_file, line_no, landed_at FROM crm_stage_changes),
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
funnel AS (
    SELECT stage, CAST(count(DISTINCT lead_id) AS BIGINT) AS lead_count,
           CAST(timezone('UTC', stage_change_ts) AS DATE) AS metric_date,
           CAST(CASE stage WHEN 'new' THEN 0 WHEN 'mql' THEN 1 WHEN 'sql' THEN 2 WHEN 'opportunity' THEN 3 WHEN 'closed_won' THEN 4 END AS BIGINT) AS stage_order
    FROM crm_silver WHERE stage IN ('new', 'mql', 'sql', 'opportunity', 'closed_won')
    GROUP BY ALL
)
SELECT * FROM funnel ORDER BY metric_date, stage_order
