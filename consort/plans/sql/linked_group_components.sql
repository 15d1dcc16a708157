WITH RECURSIVE matched AS (
    SELECT DISTINCT group_id, scap_instance_id, primary_network_name
    FROM subscriptions JOIN products USING (instance_id)
    WHERE group_id IS NOT NULL
), links (one, other) AS (
    SELECT a.group_id, b.group_id FROM matched AS a JOIN matched AS b USING (scap_instance_id)
    UNION
    SELECT a.group_id, b.group_id FROM matched AS a JOIN matched AS b USING (primary_network_name)
    WHERE regexp_full_match(primary_network_name, '[0-9]+')
), reached (group_id, relative) AS (
    SELECT DISTINCT group_id, group_id FROM matched
    UNION
    SELECT group_id, other FROM reached JOIN links ON reached.relative = one
)
SELECT group_id, min(reached.relative) AS family_id, count(*) AS family_size
FROM reached
GROUP BY ALL
