SELECT instance_id, view_month, last_day(view_month) AS month_end_date,
       dayofmonth(view_month + 1) = 1 AS is_month_end
FROM subscriptions
