SELECT * EXCLUDE (month, period) FROM ${positions_by_period}
