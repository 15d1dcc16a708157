WITH times AS (SELECT DISTINCT group_id, accessid, gpsrecord_timestamp FROM ${tag_positions})
SELECT group_id, a.accessid AS objectid_t1, a.gpsrecord_timestamp AS noted_datetime_t1,
       b.accessid AS objectid_t2, b.gpsrecord_timestamp AS noted_datetime_t2
FROM times AS a JOIN times AS b USING (group_id)
WHERE a.accessid > b.accessid AND ${pair_gap_micros} <= 3600000000
