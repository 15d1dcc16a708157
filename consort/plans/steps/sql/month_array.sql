WITH spans AS (
    SELECT instance_id, list(month) AS seen,
           generate_series(min(month), max(month), INTERVAL 1 MONTH)::DATE[] AS series
    FROM ${trunc_date_month}
    GROUP BY instance_id
)
SELECT instance_id, array_to_string(series, ',') AS months,
       coalesce(array_to_string([m FOR m IN series IF NOT list_contains(seen, m)], ','), '')
           AS missing_months
FROM spans
