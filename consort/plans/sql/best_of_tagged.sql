SELECT *, ${pair_gap_micros} // 60000000 AS between_two_accessid_minutes,
       ${pair_miles} AS distance_miles
FROM ${pairs_of_tagged}
QUALIFY ${pair_rank} = 1
