WITH ends AS (
    SELECT accessid, gpsrecord_timestamp AS started_at,
           longitude AS longitude_t1, latitude AS latitude_t1,
           lead(gpsrecord_timestamp) OVER track AS ended_at,
           lead(longitude) OVER track AS longitude_t2, lead(latitude) OVER track AS latitude_t2
    FROM ${clean_fixes}
    WINDOW track AS (PARTITION BY accessid ORDER BY gpsrecord_timestamp)
)
SELECT *, (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS gap_seconds,
       ${pair_miles} AS distance_miles, distance_miles * 3600 / gap_seconds AS speed_mph
FROM ends
WHERE ended_at IS NOT NULL
