SELECT * EXCLUDE (instance_id, provisioning_account_id) FROM ${member_rows} ORDER BY group_id
