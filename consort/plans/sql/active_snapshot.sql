SELECT * EXCLUDE (month, view_month, status, is_closing_base)
FROM ${monthly_snapshots}
WHERE month = ${last_month}
