SELECT DISTINCT group_id, primary_network_name
FROM ${member_rows}
WHERE primary_network_name IS NOT NULL AND installed_at IS NOT NULL
