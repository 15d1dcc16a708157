-- Every month's active rows on covered plans.
SELECT *, date_trunc('month', view_month)::DATE AS month
FROM subscriptions JOIN products USING (instance_id)
WHERE status = 'Active' AND is_closing_base = 1 AND view_month IS NOT NULL AND ${on_covered_plan}
