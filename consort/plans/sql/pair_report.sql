SELECT * EXCLUDE (group_id), group_id AS group_id_t1, group_id AS group_id_t2,
       2::BIGINT AS time_window_in_hour, 1::BIGINT AS group_id_rank,
       ${first_point} AS geopoint1, ${second_point} AS geopoint2,
       noted_datetime_t1 - INTERVAL 1 HOUR AS minus, noted_datetime_t1 + INTERVAL 1 HOUR AS plus
FROM ${representative_pair}
