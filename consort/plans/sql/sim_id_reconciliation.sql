WITH repaired AS (
    SELECT *, regexp_extract(primary_network_name, '[0-9]+') AS digits,
           CASE WHEN digits <> '' THEN coalesce(nullif(ltrim(digits, '0'), ''), '0') END
               AS repaired_name
    FROM ${installed_members}
)
SELECT group_id, primary_network_name, repaired_name, count(accessid) AS pings,
       CASE WHEN repaired_name IS NULL THEN 'unreadable' WHEN pings = 0 THEN 'silent'
            WHEN repaired_name = primary_network_name THEN 'matched' ELSE 'repairable' END AS outcome
FROM repaired LEFT JOIN ${positions_by_period} ON accessid::VARCHAR = repaired_name
GROUP BY group_id, primary_network_name, repaired_name
