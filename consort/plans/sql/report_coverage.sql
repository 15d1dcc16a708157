WITH counts AS (
    SELECT group_id, month, period, count(accessid) AS pings,
           count(DISTINCT accessid) AS reporting_sims
    FROM (
        SELECT group_id, unnest(range(1, 19)) AS number
        FROM (SELECT DISTINCT group_id FROM ${exact_size_groups} WHERE group_id IS NOT NULL)
    )
    JOIN ${report_periods} USING (number)
    LEFT JOIN ${tag_positions} USING (group_id, month, period)
    GROUP BY ALL
), sizes AS (SELECT group_id, count(*) AS size FROM ${installed_members} GROUP BY ALL)
SELECT counts.*, coalesce(size, 0) AS members,
       CASE WHEN members < 2 THEN 'too_few_members' WHEN pings = 0 THEN 'no_pings'
            WHEN reporting_sims = 1 THEN 'one_sim' WHEN objectid_t1 IS NULL THEN 'no_match'
            ELSE 'paired' END AS outcome
FROM counts
LEFT JOIN sizes USING (group_id)
LEFT JOIN ${representative_pair} USING (group_id, month, period)
