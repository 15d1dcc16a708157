WITH far AS (
    SELECT *, number - row_number() OVER (PARTITION BY group_id ORDER BY number) AS streak
    FROM ${representative_pair} JOIN ${report_periods} USING (month, period)
    WHERE distance_miles > 50
)
SELECT group_id, min(first_day) AS start_date, max(last_day) AS end_date, count(*) AS period_count,
       max(distance_miles) AS max_miles,
       max(last_day) = (SELECT run_month - 1 FROM settings) AS ongoing
FROM far
GROUP BY group_id, streak
HAVING count(*) >= 2
