SELECT accessid, gpsrecord_timestamp, ${ping_day} AS ping_date FROM positions
