SELECT accessid, gpsrecord_timestamp, month, period, first_day, last_day
FROM ${positions_by_period} JOIN ${report_periods} USING (month, period)
