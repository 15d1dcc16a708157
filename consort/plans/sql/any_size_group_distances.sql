WITH members AS (
    SELECT DISTINCT group_id, primary_network_name
    FROM ${active_snapshot} SEMI JOIN accounts USING (provisioning_account_id)
    WHERE installed_at IS NOT NULL
), tagged AS (
    SELECT group_id, pings.*
    FROM ${positions_by_period} AS pings JOIN members ON accessid::VARCHAR = primary_network_name
)
SELECT group_id, month, objectid_t1, objectid_t2, count(*) AS pairs,
       count(distance_miles) AS located_pairs,
       min(distance_miles) AS min_miles, max(distance_miles) AS max_miles
FROM ${distinct_pairs_of_tagged}
GROUP BY ALL
