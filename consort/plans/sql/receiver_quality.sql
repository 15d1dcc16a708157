WITH sent AS (
    SELECT accessid, count(*) AS pings, count(*) FILTER (NOT timed) AS bad_time,
           count(*) FILTER (timed AND NOT placed) AS bad_coordinates,
           count(DISTINCT gpsrecord_timestamp) FILTER (timed AND placed) AS fixes
    FROM (
        SELECT *, ${valid_position} AND NOT (longitude = 0 AND latitude = 0) AS placed,
               (year(${ping_day}) >= 2000) IS TRUE
                   AND (gpsrecord_timestamp > loaded_at) IS NOT TRUE AS timed
        FROM positions
    )
    WHERE accessid IS NOT NULL
    GROUP BY ALL
)
SELECT accessid, pings, bad_time, bad_coordinates,
       count(*) FILTER (reason = 'spike') AS spike, count(*) FILTER (reason = 'frozen') AS frozen,
       fixes - count(reason) AS sound, pings - bad_time - bad_coordinates - fixes AS repeated,
       sound / pings AS sound_share
FROM sent LEFT JOIN ${suspect_fixes} USING (accessid)
GROUP BY accessid, pings, bad_time, bad_coordinates, fixes
