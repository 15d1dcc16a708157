WITH fixes AS (SELECT *, epoch_us(gpsrecord_timestamp) AS t FROM ${member_fixes}), placed AS (
    SELECT f.group_id, f.accessid, f.gpsrecord_timestamp, partner_accessid,
           (b.t - a.t) / 1e6 AS span_seconds,
           if(b.t = a.t, 0, (f.t - a.t) / (b.t - a.t)) AS share,
           b.longitude - a.longitude AS turn,
           CASE WHEN turn >= 180 THEN turn - 360 WHEN turn < -180 THEN turn + 360 ELSE turn END
               AS eastward,
           f.longitude AS longitude_t1, f.latitude AS latitude_t1,
           a.longitude + share * eastward AS longitude_t2,
           a.latitude + share * (b.latitude - a.latitude) AS latitude_t2
    FROM fixes AS f
    JOIN (SELECT DISTINCT group_id, accessid AS partner_accessid FROM fixes) AS sims
        ON sims.group_id = f.group_id AND partner_accessid <> f.accessid
    ASOF JOIN fixes AS a ON a.group_id = f.group_id AND a.accessid = partner_accessid AND f.t >= a.t
    ASOF JOIN fixes AS b ON b.group_id = f.group_id AND b.accessid = partner_accessid AND f.t <= b.t
)
SELECT group_id, accessid, gpsrecord_timestamp, partner_accessid, span_seconds,
       if(${pair_miles} < 0.0001, 0, ${pair_miles}) AS distance_miles
FROM placed
WHERE span_seconds <= 6 * 3600
