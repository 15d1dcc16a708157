SELECT accessid, gpsrecord_timestamp, gpsrecord_timestamp - INTERVAL 1 HOUR AS minus,
       gpsrecord_timestamp + INTERVAL 1 HOUR AS plus
FROM positions
