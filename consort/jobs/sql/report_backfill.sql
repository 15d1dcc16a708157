WITH january AS (SELECT * REPLACE (DATE '2024-01-01' AS run_month) FROM settings)
SELECT DATE '2024-02-01' AS run_month, * FROM ${representative_pair}
UNION ALL
SELECT DATE '2024-01-01', * FROM ${previous_edition}
UNION ALL
SELECT DATE '2023-12-01', * FROM (WITH settings AS (FROM january) FROM ${previous_edition})
