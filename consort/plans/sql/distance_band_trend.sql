WITH counts AS (
    SELECT month, period, band, count(group_id) AS group_count
    FROM (SELECT *, unnest(['together', 'near', 'far', 'unknown']) AS band FROM ${report_periods})
    LEFT JOIN (SELECT *, ${distance_band} AS band FROM ${representative_pair})
        USING (month, period, band)
    GROUP BY ALL
)
SELECT *, group_count / nullif(sum(group_count) OVER (PARTITION BY month, period), 0) AS share,
       group_count - lag(group_count) OVER (PARTITION BY band ORDER BY month, period) AS count_change
FROM counts
