SELECT accessid, count(*) AS pings, accessid::VARCHAR AS sim_text FROM positions GROUP BY accessid
