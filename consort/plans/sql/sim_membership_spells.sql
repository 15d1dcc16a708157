WITH listed AS (
    SELECT DISTINCT primary_network_name, group_id, month,
           year(month) * 12 + month(month)
           - dense_rank() OVER (PARTITION BY primary_network_name, group_id ORDER BY month) AS spell
    FROM ${monthly_snapshots}
    WHERE primary_network_name IS NOT NULL AND group_id IS NOT NULL
)
SELECT primary_network_name, group_id, min(month) AS valid_from, last_day(max(month)) AS valid_to,
       count(*) AS month_count,
       valid_to >= (SELECT max(view_month) FROM subscriptions) AS is_current
FROM listed
GROUP BY primary_network_name, group_id, spell
