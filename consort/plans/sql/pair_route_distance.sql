WITH fixes AS ${member_fixes}, compared AS (
    SELECT group_id, month, period, a.accessid AS own, a.gpsrecord_timestamp, b.accessid AS other,
           a.longitude AS longitude_t1, a.latitude AS latitude_t1,
           b.longitude AS longitude_t2, b.latitude AS latitude_t2
    FROM fixes AS a JOIN fixes AS b USING (group_id, month, period)
    WHERE own <> other
), offsets AS (
    SELECT group_id, month, period, own, gpsrecord_timestamp, other, min(${pair_miles}) AS miles
    FROM compared
    GROUP BY ALL
)
SELECT group_id, month, period, greatest(own, other) AS objectid_t1, least(own, other) AS objectid_t2,
       count(*) FILTER (own > other) AS fixes_t1, count(*) FILTER (own < other) AS fixes_t2,
       min(miles) AS min_miles, avg(miles) AS mean_miles, max(miles) AS max_miles
FROM offsets
GROUP BY ALL
