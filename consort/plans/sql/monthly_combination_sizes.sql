SELECT month, product_name, product_cluster, package_group_name, subscription_plan_id,
       subscription_plan_name, group_id, scap_instance_id, scap_subscription_plan_id,
       scap_subscription_plan_name, count(primary_network_name) AS count_imsi
FROM ${monthly_snapshots}
WHERE coalesce(group_id, scap_instance_id) IS NOT NULL
GROUP BY ALL
