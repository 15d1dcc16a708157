SELECT provisioning_account_id, min(customer_name) AS customer_name,
       count(DISTINCT group_id) AS group_count,
       count(DISTINCT group_id) FILTER (distance_miles IS NOT NULL) AS located_groups,
       count(DISTINCT group_id) FILTER (distance_miles > 50) AS far_groups,
       far_groups / nullif(located_groups, 0) AS far_share, max(distance_miles) AS max_miles
FROM ${member_rows}
JOIN accounts USING (provisioning_account_id)
LEFT JOIN ${representative_pair} USING (group_id)
GROUP BY provisioning_account_id
