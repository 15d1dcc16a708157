WITH fixes AS (
    SELECT *, epoch_us(gpsrecord_timestamp) AS t, t // 3600000000 AS hour, ${ping_day} AS day
    FROM ${clean_fixes} SEMI JOIN ${report_periods} ON ${ping_day} BETWEEN first_day AND last_day
), near_in_time AS (
    SELECT greatest(a.accessid, b.accessid) AS high_accessid,
           least(a.accessid, b.accessid) AS low_accessid, a.day AS encounter_date,
           a.longitude AS longitude_t1, a.latitude AS latitude_t1,
           b.longitude AS longitude_t2, b.latitude AS latitude_t2
    FROM (SELECT *, unnest([hour, hour + 1]) AS reached FROM fixes) AS a
    JOIN fixes AS b ON b.hour = a.reached
    WHERE a.accessid <> b.accessid AND (a.t, a.accessid) < (b.t, b.accessid)
      AND b.t - a.t <= 3600000000
)
SELECT high_accessid, low_accessid, encounter_date, count(*) AS match_count,
       min(${pair_miles}) AS min_miles
FROM near_in_time
WHERE ${pair_miles} <= 0.5
GROUP BY ALL
