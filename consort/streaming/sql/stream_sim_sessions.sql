WITH times AS (
    SELECT DISTINCT accessid, gpsrecord_timestamp AS sent
    FROM ${on_time_pings}
    WHERE accessid IS NOT NULL
), gaps AS (
    SELECT *, epoch_us(sent) - epoch_us(lag(sent) OVER (PARTITION BY accessid ORDER BY sent)) AS gap
    FROM times
), numbered AS (
    SELECT *, count(*) FILTER (gap > 3600000000) OVER (PARTITION BY accessid ORDER BY sent) AS number
    FROM gaps
)
SELECT accessid, min(sent) AS started_at, max(sent) AS ended_at, count(*) AS ping_times
FROM numbered
GROUP BY accessid, number
