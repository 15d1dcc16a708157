WITH delays AS (
    SELECT month, period, make_timestamp(epoch_us(loaded_at)) AS loaded,
           (epoch_us(loaded_at) - epoch_us(gpsrecord_timestamp)) // 1000000 AS delay,
           count(*) OVER (PARTITION BY month, period ORDER BY delay) AS at_most,
           count(*) OVER (PARTITION BY month, period) AS total
    FROM positions JOIN ${report_periods} ON ${ping_day} BETWEEN first_day AND last_day
    WHERE loaded_at >= gpsrecord_timestamp
)
SELECT month, period, count(*) AS pings,
       count(*) FILTER (loaded < month + INTERVAL 1 MONTH) AS by_first,
       count(*) FILTER (loaded < month + INTERVAL '1 month 8 days') AS by_ninth,
       min(delay) FILTER (at_most >= 0.5 * total) AS median_delay,
       min(delay) FILTER (at_most >= 0.99 * total) AS p99_delay, max(delay) AS max_delay
FROM delays
GROUP BY ALL
