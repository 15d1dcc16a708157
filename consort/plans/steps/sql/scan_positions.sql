SELECT accessid, gpsrecord_timestamp, longitude, latitude FROM positions
