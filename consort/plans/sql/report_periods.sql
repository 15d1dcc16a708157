-- The reported periods, numbered in time order.
WITH days AS (
    SELECT unnest(range(run_month - to_months(month_count), run_month, INTERVAL 1 DAY))::DATE AS day,
           period_cuts
    FROM settings
)
SELECT date_trunc('month', day)::DATE AS month,
       1 + len([cut FOR cut IN period_cuts IF cut < dayofmonth(day)]) AS period,
       min(day) AS first_day, max(day) AS last_day, row_number() OVER (ORDER BY min(day)) AS number
FROM days
GROUP BY 1, 2
