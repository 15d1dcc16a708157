SELECT COLUMNS('^(group_id|longitude|latitude)') AS '\1_t1', accessid AS objectid_t1,
       gpsrecord_timestamp AS noted_datetime_t1
FROM ${tag_positions}
