SELECT * EXCLUDE (month) FROM ${monthly_combinations} WHERE month = ${last_month}
