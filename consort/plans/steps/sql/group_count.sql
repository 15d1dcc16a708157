SELECT * EXCLUDE (month) FROM ${monthly_combination_sizes} WHERE month = ${last_month}
