SELECT * FROM ${installed_members} ORDER BY ALL
