SELECT accessid, gpsrecord_timestamp, longitude, latitude, month, period
FROM positions JOIN ${report_periods} ON ${ping_day} BETWEEN first_day AND last_day
