WITH times (group_id, primary_network_name, sent) AS (
    SELECT group_id, accessid::VARCHAR, gpsrecord_timestamp FROM ${tag_positions}
    UNION
    SELECT *, unnest([TIMESTAMPTZ '2023-08-01 00:00:00+00', TIMESTAMPTZ '2024-02-01 00:00:00+00'])
    FROM ${installed_members}
), gaps AS (
    SELECT group_id, primary_network_name, sent AS silent_from,
           lead(sent) OVER (PARTITION BY group_id, primary_network_name ORDER BY sent) AS silent_until
    FROM times
)
SELECT *, (epoch_us(silent_until) - epoch_us(silent_from)) // 3600000000 AS silent_hours,
       silent_until = TIMESTAMPTZ '2024-02-01 00:00:00+00' AS ongoing
FROM gaps
WHERE epoch_us(silent_until) - epoch_us(silent_from) > 240 * 3600000000
