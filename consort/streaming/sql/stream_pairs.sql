WITH on_time AS ${on_time_pings}
FROM (WITH positions AS (FROM on_time) FROM ${distinct_pairs})
