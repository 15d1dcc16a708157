SELECT * FROM subscriptions WHERE status = 'Active' AND is_closing_base = 1
