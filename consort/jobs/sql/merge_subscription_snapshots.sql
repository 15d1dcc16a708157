SELECT instance_id, provisioning_account_id, primary_network_name, status,
       min(month) OVER instance AS first_month, month AS last_month,
       count(DISTINCT month) OVER instance AS months_seen,
       month = max(month) OVER () AS in_latest_snapshot
FROM (SELECT *, date_trunc('month', view_month)::DATE AS month FROM subscriptions)
WHERE instance_id IS NOT NULL AND view_month IS NOT NULL
WINDOW instance AS (PARTITION BY instance_id)
QUALIFY row_number() OVER (
    PARTITION BY instance_id
    ORDER BY month DESC, is_closing_base IS DISTINCT FROM 1, view_month DESC,
             primary_network_name NULLS LAST, status NULLS LAST,
             provisioning_account_id NULLS LAST) = 1
