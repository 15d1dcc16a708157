-- The stops in busy cells, each with its anchorage's lowest cell.
WITH RECURSIVE stops AS (
    SELECT *, floor(longitude * 8)::BIGINT AS x, floor(latitude * 8)::BIGINT AS y FROM ${track_stops}
), busy AS (
    SELECT x, y FROM stops GROUP BY ALL HAVING count(*) >= 2
), reached (x, y, to_x, to_y) AS (
    SELECT x, y, x, y FROM busy
    UNION
    SELECT reached.x, reached.y, busy.x, busy.y
    FROM reached JOIN busy ON busy.y BETWEEN to_y - 1 AND to_y + 1
    WHERE abs(busy.x - to_x) IN (0, 1, 2879)
), named AS (
    SELECT x, y, min([to_x, to_y]) AS lowest, count(*) AS cells FROM reached GROUP BY ALL
)
SELECT stops.*, lowest[1] AS cell_x, lowest[2] AS cell_y, cells FROM stops JOIN named USING (x, y)
