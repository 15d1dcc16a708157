SELECT snapshot.*, count_imsi
FROM ${active_snapshot} AS snapshot JOIN ${exact_size_groups} USING (group_id, subscription_plan_id)
