WITH RECURSIVE linked AS (
    SELECT date_trunc('month', encounter_date)::DATE AS month, accessid, other
    FROM ${encounters_each_way}
    GROUP BY ALL
    HAVING count(*) >= 3
), reached AS (
    FROM linked
    UNION
    SELECT reached.month, reached.accessid, linked.other
    FROM reached JOIN linked ON linked.month = reached.month AND linked.accessid = reached.other
)
SELECT month, accessid, min(other) AS cluster_id, count(*) AS cluster_size,
       count(linked.other) AS links
FROM reached LEFT JOIN linked USING (month, accessid, other)
GROUP BY ALL
