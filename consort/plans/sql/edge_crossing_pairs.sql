WITH pings AS (
    SELECT DISTINCT group_id, accessid, gpsrecord_timestamp AS sent, first_day, ${ping_day} AS day
    FROM ${tag_positions} JOIN ${report_periods} USING (month, period)
)
SELECT a.group_id, a.accessid AS earlier_accessid, a.sent AS earlier_time,
       b.accessid AS later_accessid, b.sent AS later_time, b.first_day AS edge_date,
       (epoch_us(b.sent) - epoch_us(a.sent)) // 60000000 AS gap_minutes
FROM pings AS a JOIN pings AS b ON a.group_id = b.group_id AND a.day + 1 = b.day
WHERE a.accessid <> b.accessid AND a.first_day < b.first_day AND b.sent <= a.sent + INTERVAL 1 HOUR
