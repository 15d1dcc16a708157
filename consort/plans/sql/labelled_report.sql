SELECT report.group_id, month, period, objectid_t1, objectid_t2, between_two_accessid_minutes,
       distance_miles, provisioning_account_id, subscription_plan_name, product_cluster
FROM ${representative_pair} AS report
JOIN ${active_snapshot} AS snapshot
    ON report.group_id = snapshot.group_id AND objectid_t1::VARCHAR = primary_network_name
SEMI JOIN accounts USING (provisioning_account_id)
QUALIFY row_number() OVER (
    PARTITION BY report.group_id, month, period
    ORDER BY provisioning_account_id, subscription_plan_name, product_cluster NULLS LAST) = 1
