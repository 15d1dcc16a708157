WITH legs AS (
    SELECT *, speed_mph < 0.5 AND gap_seconds <= 48 * 3600 AS still FROM ${legs_with_ends}
), runs AS (
    SELECT *, count(*) FILTER (NOT still) OVER (PARTITION BY accessid ORDER BY started_at) AS run
    FROM legs
)
SELECT accessid, min(runs.started_at) AS started_at, max(runs.ended_at) AS ended_at,
       count(*) + 1 AS fixes, arg_min(longitude_t1, runs.started_at) AS longitude,
       arg_min(latitude_t1, runs.started_at) AS latitude
FROM runs
WHERE still
GROUP BY accessid, run
HAVING max(runs.ended_at) >= min(runs.started_at) + INTERVAL 6 HOUR
