SELECT * FROM ${clean_fixes}
QUALIFY gpsrecord_timestamp = max(gpsrecord_timestamp) OVER (PARTITION BY accessid)
