SELECT accessid, gpsrecord_timestamp, dayofmonth(${ping_day}) AS day_number,
       1 + (day_number > 10)::BIGINT + (day_number > 20)::BIGINT AS period
FROM positions
