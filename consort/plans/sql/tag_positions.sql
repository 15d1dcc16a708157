SELECT group_id, pings.*
FROM ${positions_by_period} AS pings
JOIN ${installed_members} ON accessid::VARCHAR = primary_network_name
