SELECT group_id, greatest(noted_datetime_t1, noted_datetime_t2) AS moment,
       min(distance_miles) AS miles
FROM ${distinct_pairs}
WHERE distance_miles IS NOT NULL
GROUP BY ALL
