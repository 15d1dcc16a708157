SELECT * FROM ${monthly_combinations}
