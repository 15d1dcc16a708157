WITH hours AS (SELECT *, epoch_us(gpsrecord_timestamp) // 3600000000 AS hour FROM ${on_time_pings})
SELECT to_timestamp(opening * 3600) AS window_start, to_timestamp((opening + 2) * 3600) AS window_end,
       count(*) AS pings, count(DISTINCT accessid) AS sims,
       count(*) FILTER (NOT ${valid_position}) AS bad_positions
FROM (SELECT *, unnest([hour - 1, hour]) AS opening FROM hours)
GROUP BY opening
