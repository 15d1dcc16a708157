WITH sizes AS (
    SELECT group_id, count(primary_network_name) AS sim_rows,
           count(DISTINCT primary_network_name) AS distinct_sims,
           (SELECT count(subscription_plan_id) FROM ${exact_size_groups} AS c
            WHERE c.group_id = s.group_id) AS qualifying_sets
    FROM ${active_snapshot} AS s
    WHERE group_id IS NOT NULL
    GROUP BY group_id
)
SELECT *, CASE WHEN qualifying_sets = 0 AND distinct_sims = 2 THEN 'missed'
               WHEN qualifying_sets > 0 AND distinct_sims = 1 THEN 'single_sim'
               WHEN qualifying_sets > 0 AND distinct_sims > 2 THEN 'extra_sims' END AS finding
FROM sizes
WHERE finding IS NOT NULL
