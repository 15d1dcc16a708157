WITH covered AS (FROM products WHERE ${on_covered_plan}), judged AS (
    SELECT date_trunc('month', view_month)::DATE AS month,
           status = 'Active' AND is_closing_base = 1 AS active,
           instance_id IN (SELECT instance_id FROM covered) AS planned,
           EXISTS (
               FROM covered JOIN ${monthly_combinations} AS c USING (group_id, subscription_plan_id)
               WHERE covered.instance_id = s.instance_id AND c.month = date_trunc('month', view_month)
           ) AS grouped,
           provisioning_account_id IN (SELECT provisioning_account_id FROM accounts) AS known,
           installed_at IS NOT NULL AND primary_network_name IS NOT NULL AS installed
    FROM subscriptions AS s
    WHERE view_month IS NOT NULL
)
SELECT month, count(*) AS snapshot_rows, count(*) FILTER (active) AS active_rows,
       count(*) FILTER (active AND planned) AS plan_rows,
       count(*) FILTER (active AND grouped) AS group_rows,
       count(*) FILTER (active AND grouped AND known) AS account_rows,
       count(*) FILTER (active AND grouped AND known AND installed) AS installed_rows
FROM judged
GROUP BY ALL
