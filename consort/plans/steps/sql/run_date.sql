SELECT accessid, DATE '2024-02-09' AS run_date, run_date - max(${ping_day}) AS days_since_ping
FROM positions
GROUP BY accessid
