SELECT *, (month - INTERVAL 5 MONTH)::DATE AS first_reported_month FROM ${trunc_date_month}
