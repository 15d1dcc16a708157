-- The settings of the pinned edition.
SELECT DATE '2024-02-01' AS run_month, 6 AS month_count, [10, 20] AS period_cuts,
       2 AS group_size, 60 AS band_minutes
