WITH fixes AS ${clean_fixes},
jumps AS (FROM ${track_legs} WHERE distance_miles > 50 AND speed_mph > 50),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY accessid ORDER BY gpsrecord_timestamp)
              - row_number() OVER (PARTITION BY accessid, longitude, latitude
                                   ORDER BY gpsrecord_timestamp) AS run
    FROM fixes
)
SELECT accessid, gpsrecord_timestamp, longitude, latitude, 'frozen' AS reason
FROM runs
WINDOW same AS (PARTITION BY accessid, longitude, latitude, run)
QUALIFY count(*) OVER same >= 5 AND gpsrecord_timestamp > min(gpsrecord_timestamp) OVER same
    AND max(gpsrecord_timestamp) OVER same >= min(gpsrecord_timestamp) OVER same + INTERVAL 24 HOUR
UNION ALL
SELECT accessid, gpsrecord_timestamp, longitude, latitude, 'spike'
FROM fixes
SEMI JOIN jumps AS away ON away.accessid = fixes.accessid AND away.ended_at = gpsrecord_timestamp
SEMI JOIN jumps AS back ON back.accessid = fixes.accessid AND back.started_at = gpsrecord_timestamp
