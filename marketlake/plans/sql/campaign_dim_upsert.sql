-- Type 1 changes applied to the campaign dimension.
WITH rows AS (
    SELECT campaign_id, campaign_name, channel_type, budget_usd, start_date, end_date, 0 AS is_change, NULL::TIMESTAMPTZ AS changed FROM campaigns
    UNION ALL
    SELECT campaign_id, campaign_name, channel_type, budget_usd, start_date, end_date, 1, changed_at FROM campaign_changes
)
SELECT campaign_id, campaign_name, channel_type, budget_usd, start_date, end_date FROM rows
QUALIFY row_number() OVER (PARTITION BY campaign_id ORDER BY is_change DESC, changed DESC NULLS LAST,
    campaign_name DESC NULLS LAST, channel_type DESC NULLS LAST, budget_usd DESC NULLS LAST,
    start_date DESC NULLS LAST, end_date DESC NULLS LAST) = 1
