-- Every month's qualifying combinations.
SELECT * FROM ${monthly_combination_sizes} WHERE count_imsi = (SELECT group_size FROM settings)
