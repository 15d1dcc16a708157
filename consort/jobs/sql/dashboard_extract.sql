SELECT *
FROM ${labelled_report}
JOIN (SELECT provisioning_account_id, min(customer_name) AS customer_name FROM accounts GROUP BY ALL)
    USING (provisioning_account_id)
