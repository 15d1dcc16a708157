SELECT pings.*, group_id
FROM ${scan_positions} AS pings JOIN ${installed_members} ON accessid::VARCHAR = primary_network_name
