WITH earlier AS (SELECT * REPLACE ((run_month - INTERVAL 1 MONTH)::DATE AS run_month) FROM settings)
FROM (WITH settings AS (FROM earlier) FROM ${representative_pair})
