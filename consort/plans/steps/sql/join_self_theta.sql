WITH sims AS (
    SELECT group_id, try_cast(primary_network_name AS BIGINT) AS accessid
    FROM ${installed_members}
    WHERE accessid::VARCHAR = primary_network_name
)
SELECT a.*, max(b.accessid) AS partner_accessid
FROM sims AS a JOIN sims AS b ON a.group_id = b.group_id AND a.accessid <> b.accessid
GROUP BY ALL
