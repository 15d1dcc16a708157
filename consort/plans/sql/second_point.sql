SELECT ${map_point} FROM (SELECT longitude_t2 AS longitude, latitude_t2 AS latitude)
