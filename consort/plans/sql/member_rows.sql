SELECT snapshot.*
FROM ${active_snapshot} AS snapshot
JOIN accounts USING (provisioning_account_id)
JOIN ${exact_size_groups} USING (group_id, subscription_plan_id)
