SELECT group_id, unnest((SELECT list(DISTINCT month) FROM ${report_periods})) AS month
FROM (SELECT DISTINCT group_id FROM ${exact_size_groups} WHERE group_id IS NOT NULL)
