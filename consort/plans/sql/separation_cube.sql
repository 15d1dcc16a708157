SELECT grouping(month, product_cluster, subscription_plan_name) AS rolled_up,
       month, product_cluster, subscription_plan_name,
       count(*) AS report_rows, count(*) FILTER (distance_miles > 50) AS far_rows,
       count(DISTINCT group_id) AS group_count,
       count(DISTINCT group_id) FILTER (distance_miles > 50) AS far_groups,
       avg(distance_miles) AS mean_miles
FROM ${labelled_report}
GROUP BY CUBE (month, product_cluster, subscription_plan_name)
HAVING count(*) > 0
