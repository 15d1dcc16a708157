WITH totals AS (
    SELECT group_id, count(*) FILTER (distance_miles > 50) AS far_periods,
           count(distance_miles) AS located_periods, max(distance_miles) AS max_miles,
           max(noted_datetime_t1) FILTER (distance_miles > 50) AS last_far_time
    FROM ${representative_pair}
    GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY far_periods DESC, located_periods, max_miles DESC, group_id)
           AS list_rank, *
FROM totals
WHERE far_periods > 0
QUALIFY list_rank <= 100
