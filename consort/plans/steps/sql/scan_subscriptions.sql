SELECT instance_id, provisioning_account_id, view_month, primary_network_name, status,
       is_closing_base, installed_at, COLUMNS('^scap_')
FROM subscriptions
