SELECT instance_id, view_month, date_trunc('month', view_month)::DATE AS month
FROM subscriptions
WHERE view_month IS NOT NULL
