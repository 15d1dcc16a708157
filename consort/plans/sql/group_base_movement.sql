WITH base AS (SELECT DISTINCT month, group_id FROM ${monthly_combinations} WHERE group_id IS NOT NULL),
calendar AS (
    SELECT unnest(generate_series(date_trunc('month', min(view_month)),
                                  date_trunc('month', max(view_month)), INTERVAL 1 MONTH))::DATE AS m
    FROM subscriptions
), counts AS (
    SELECT m, (SELECT count(*) FROM base WHERE month = m) AS group_count,
           (SELECT count(*) FROM base WHERE month = m - INTERVAL 1 MONTH) AS count_before,
           (SELECT count(*) FROM base AS a JOIN base AS b USING (group_id)
            WHERE a.month = m AND b.month = m - INTERVAL 1 MONTH) AS kept_groups,
           (SELECT count(*) FROM (SELECT min(month) AS since FROM base GROUP BY group_id)
            WHERE since = m) AS new_groups
    FROM calendar
)
SELECT m AS month, group_count, kept_groups, new_groups,
       group_count - kept_groups - new_groups AS returned_groups,
       count_before - kept_groups AS lost_groups
FROM counts
