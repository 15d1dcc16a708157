SELECT *, 2::BIGINT AS time_window_in_hour, ${first_point} AS geopoint1, ${second_point} AS geopoint2
FROM ${distinct_pairs}
