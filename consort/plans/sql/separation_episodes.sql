WITH numbered AS (
    SELECT *, count(*) FILTER (miles <= 50) OVER in_time AS episode,
           lead(moment) OVER in_time AS next_moment
    FROM ${pair_moments}
    WINDOW in_time AS (PARTITION BY group_id ORDER BY moment)
)
SELECT group_id, min(moment) AS started_at, max(moment) AS last_far_at,
       last(next_moment ORDER BY moment) AS rejoined_at, count(*) AS moments, max(miles) AS max_miles
FROM numbered
WHERE miles > 50
GROUP BY group_id, episode
