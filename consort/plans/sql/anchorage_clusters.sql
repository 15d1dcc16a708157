SELECT cell_x, cell_y, cells, count(*) AS stops, count(DISTINCT accessid) AS sims
FROM ${anchorage_stops}
GROUP BY ALL
