WITH settings AS (
    SELECT DATE '2024-01-01' AS run_month, 3 AS month_count, [7, 14, 21] AS period_cuts,
           3 AS group_size, 30 AS band_minutes
)
SELECT * FROM ${representative_pair}
