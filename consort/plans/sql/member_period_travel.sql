WITH travel AS (
    SELECT group_id, fixes.accessid, month, period, count(*) AS fixes,
           coalesce(sum(distance_miles) FILTER (speed_mph <= 50), 0) AS travelled_miles,
           count(*) FILTER (speed_mph > 50) AS skipped_legs
    FROM ${member_fixes} AS fixes
    JOIN ${report_periods} USING (month, period)
    LEFT JOIN ${track_legs} AS legs
        ON legs.accessid = fixes.accessid AND ended_at = gpsrecord_timestamp
        AND epoch_us(started_at) >= epoch_us(first_day)
    GROUP BY ALL
)
SELECT *, max(travelled_miles) OVER (
    PARTITION BY group_id, month, period
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW) AS partner_miles
FROM travel
