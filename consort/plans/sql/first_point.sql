SELECT ${map_point} FROM (SELECT longitude_t1 AS longitude, latitude_t1 AS latitude)
