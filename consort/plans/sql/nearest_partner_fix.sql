WITH fixes AS ${member_fixes}, nearest AS (
    SELECT a.group_id, a.accessid, a.gpsrecord_timestamp,
           b.accessid AS partner_accessid, b.gpsrecord_timestamp AS partner_timestamp,
           (epoch_us(b.gpsrecord_timestamp) - epoch_us(a.gpsrecord_timestamp)) / 1e6 AS gap_seconds,
           a.longitude AS longitude_t1, a.latitude AS latitude_t1,
           b.longitude AS longitude_t2, b.latitude AS latitude_t2
    FROM fixes AS a LEFT JOIN fixes AS b ON a.group_id = b.group_id AND a.accessid <> b.accessid
    QUALIFY row_number() OVER (
        PARTITION BY a.group_id, a.accessid, a.gpsrecord_timestamp
        ORDER BY abs(gap_seconds), partner_timestamp, partner_accessid DESC) = 1
)
SELECT * EXCLUDE (longitude_t1, latitude_t1, longitude_t2, latitude_t2),
       ${pair_miles} AS distance_miles
FROM nearest
