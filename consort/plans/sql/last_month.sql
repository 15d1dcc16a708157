SELECT (run_month - INTERVAL 1 MONTH)::DATE FROM settings
