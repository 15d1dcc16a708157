SELECT * FROM ${join_equi} JOIN ${scan_accounts} USING (provisioning_account_id)
