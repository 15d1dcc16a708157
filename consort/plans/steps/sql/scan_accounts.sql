SELECT provisioning_account_id FROM accounts
