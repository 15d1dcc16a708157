SELECT group_id, COLUMNS('^(objectid|noted_datetime)_'),
       distance_miles / 0.00062137 AS distance_meters, distance_miles
FROM ${representative_pair}
WHERE distance_miles IS NOT NULL
