WITH tagged AS ${tag_positions}
SELECT *, noted_datetime_t1 - INTERVAL 1 HOUR AS minus, noted_datetime_t1 + INTERVAL 1 HOUR AS plus
FROM ${pairs_of_tagged}
