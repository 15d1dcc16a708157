SELECT * FROM ${group_members} WHERE installed_at IS NOT NULL AND primary_network_name IS NOT NULL
