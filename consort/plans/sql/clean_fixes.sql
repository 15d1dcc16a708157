SELECT accessid, gpsrecord_timestamp, ${wrapped_longitude} AS longitude, latitude, loaded_at
FROM positions
WHERE accessid IS NOT NULL AND gpsrecord_timestamp >= TIMESTAMPTZ '2000-01-01 00:00:00+00'
  AND (gpsrecord_timestamp > loaded_at) IS NOT TRUE
  AND ${valid_position} AND NOT (longitude = 0 AND latitude = 0)
QUALIFY row_number() OVER (
    PARTITION BY accessid, gpsrecord_timestamp
    ORDER BY loaded_at DESC NULLS LAST, positions.longitude, latitude) = 1
