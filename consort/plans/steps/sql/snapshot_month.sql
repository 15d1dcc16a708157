SELECT ${last_month} AS snapshot_month, count(*) AS snapshot_rows FROM ${filter_scalar_subquery}
