SELECT * EXCLUDE (month, period) FROM ${pair_report}
