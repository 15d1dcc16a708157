SELECT group_id, COLUMNS('^(objectid|noted_datetime)_'), ${pair_gap_micros} AS gap_micros,
       between_two_accessid_minutes
FROM ${representative_pair}
