SELECT month AS month_start_date, month + 9 AS p1_end_date, month + 10 AS p2_start_date,
       month + 19 AS p2_end_date, month + 20 AS p3_start_date, max(last_day) AS month_end_date,
       count(gpsrecord_timestamp) FILTER (period = 1) AS p1_pings,
       count(gpsrecord_timestamp) FILTER (period = 2) AS p2_pings,
       count(gpsrecord_timestamp) FILTER (period = 3) AS p3_pings
FROM ${report_periods} LEFT JOIN ${positions_by_period} USING (month, period)
GROUP BY month
