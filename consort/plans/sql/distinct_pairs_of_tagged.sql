SELECT DISTINCT *, ${pair_gap_micros} // 60000000 AS between_two_accessid_minutes,
       ${pair_miles} AS distance_miles
FROM ${pairs_of_tagged}
WHERE objectid_t1 > objectid_t2
