SELECT * EXCLUDE (between_two_accessid_minutes, distance_miles),
       distance_miles / 0.00062137 AS distance_meters
FROM ${representative_pair}
WHERE distance_miles IS NOT NULL
