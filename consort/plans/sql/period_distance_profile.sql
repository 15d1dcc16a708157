SELECT group_id, month, period, count(*) AS pairs, count(pair.distance_miles) AS located_pairs,
       count(*) FILTER (pair.distance_miles > 50) AS far_pairs,
       min(pair.distance_miles) AS min_miles, median(pair.distance_miles) AS median_miles,
       avg(pair.distance_miles) AS mean_miles, max(pair.distance_miles) AS max_miles,
       max(reported.distance_miles) AS reported_miles
FROM ${distinct_pairs} AS pair JOIN ${representative_pair} AS reported USING (group_id, month, period)
GROUP BY ALL
