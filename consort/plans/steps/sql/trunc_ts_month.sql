SELECT accessid, gpsrecord_timestamp,
       to_timestamp(epoch(date_trunc('month', ${ping_day}))) AS month_started_at
FROM positions
