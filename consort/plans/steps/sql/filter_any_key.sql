SELECT * FROM ${active_snapshot} WHERE coalesce(group_id, scap_instance_id) IS NOT NULL
