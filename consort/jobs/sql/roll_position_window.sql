SELECT ${ping_day} AS ping_date, count(*) AS pings, count(DISTINCT accessid) AS sims,
       count(*) FILTER (
           ${ping_day} >= DATE '2024-01-01' OR loaded_at >= TIMESTAMPTZ '2024-01-09 00:00:00+00'
       ) AS added_pings
FROM positions
WHERE ping_date BETWEEN DATE '2023-08-01' AND DATE '2024-01-31'
GROUP BY ping_date
