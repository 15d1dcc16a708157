WITH pairs AS (FROM ${distinct_pairs} WHERE distance_miles IS NOT NULL),
sides (group_id, month, sim, sent, longitude, latitude, miles) AS (
    SELECT group_id, month, COLUMNS('_t1'), distance_miles FROM pairs
    UNION ALL
    SELECT group_id, month, COLUMNS('_t2'), distance_miles FROM pairs
),
sightings AS (SELECT * EXCLUDE (miles), max(miles) > 50 AS far FROM sides GROUP BY ALL)
SELECT cell_degrees, month,
       floor(${wrapped_longitude} / cell_degrees)::BIGINT * cell_degrees AS cell_west,
       least(floor(latitude / cell_degrees)::BIGINT * cell_degrees, 90 - cell_degrees) AS cell_south,
       count(*) AS sightings, count(*) FILTER (far) AS far_sightings,
       count(DISTINCT group_id) AS group_count
FROM (SELECT *, unnest([1, 5, 30])::BIGINT AS cell_degrees FROM sightings)
GROUP BY ALL
