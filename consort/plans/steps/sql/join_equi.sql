SELECT * FROM subscriptions JOIN products USING (instance_id)
