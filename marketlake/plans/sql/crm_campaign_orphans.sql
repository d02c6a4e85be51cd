-- Campaign ids used by clean CRM records but missing from the dimension.
WITH crm_rec AS (SELECT DISTINCT ON (source_file, line_no) lead_id, opportunity_id, campaign_id, stage, stage_change_ts, deal_value_usd, owner_region, source_file, line_no, landed_at FROM crm_stage_changes),
crm_clean AS (SELECT * FROM crm_rec WHERE lead_id IS NOT NULL AND stage IS NOT NULL AND stage_change_ts IS NOT NULL),
orphans AS (
    SELECT campaign_id, CAST(count(*) AS BIGINT) AS records, CAST(count(DISTINCT lead_id) AS BIGINT) AS leads,
           'referential_integrity' AS rule
    FROM crm_clean WHERE campaign_id IS NOT NULL AND campaign_id NOT IN (SELECT campaign_id FROM campaigns)
    GROUP BY campaign_id
)
SELECT * FROM orphans
