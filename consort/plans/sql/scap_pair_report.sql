WITH members AS (
    SELECT DISTINCT scap_instance_id, primary_network_name
    FROM ${active_snapshot}
    SEMI JOIN accounts USING (provisioning_account_id)
    SEMI JOIN (FROM ${exact_size_groups} WHERE group_id IS NULL)
        USING (scap_instance_id, subscription_plan_id)
    WHERE group_id IS NULL AND installed_at IS NOT NULL
), tagged AS (
    SELECT scap_instance_id AS group_id, pings.*
    FROM ${positions_by_period} AS pings JOIN members ON accessid::VARCHAR = primary_network_name
)
SELECT * RENAME (group_id AS scap_instance_id) FROM ${best_of_tagged}
