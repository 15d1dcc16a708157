SELECT * FROM subscriptions WHERE date_trunc('month', view_month) = ${last_month}
