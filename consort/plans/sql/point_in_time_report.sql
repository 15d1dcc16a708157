WITH members AS (
    SELECT DISTINCT month, group_id, primary_network_name
    FROM ${monthly_snapshots}
    SEMI JOIN accounts USING (provisioning_account_id)
    SEMI JOIN ${monthly_combinations} USING (month, group_id, subscription_plan_id)
    WHERE installed_at IS NOT NULL
), tagged AS (
    SELECT group_id, pings.*
    FROM ${positions_by_period} AS pings
    JOIN members ON accessid::VARCHAR = primary_network_name AND pings.month = members.month
)
SELECT * FROM ${best_of_tagged}
