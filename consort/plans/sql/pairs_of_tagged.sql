-- All ordered pairs within the band, from a table "tagged" that the including file defines.
SELECT group_id, month, period,
       a.accessid AS objectid_t1, a.gpsrecord_timestamp AS noted_datetime_t1,
       a.longitude AS longitude_t1, a.latitude AS latitude_t1,
       b.accessid AS objectid_t2, b.gpsrecord_timestamp AS noted_datetime_t2,
       b.longitude AS longitude_t2, b.latitude AS latitude_t2
FROM tagged AS a JOIN tagged AS b USING (group_id, month, period)
WHERE a.accessid <> b.accessid
  AND ${pair_gap_micros} <= (SELECT band_minutes::BIGINT * 60000000 FROM settings)
