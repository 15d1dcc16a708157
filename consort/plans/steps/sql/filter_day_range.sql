SELECT * FROM ${scan_positions} WHERE dayofmonth(${ping_day}) BETWEEN 11 AND 20
