SELECT group_id, COLUMNS('^(objectid|noted_datetime)_'),
       (epoch_us(noted_datetime_t1) - epoch_us(noted_datetime_t2)) // 60000000 AS elapsed_minutes,
       elapsed_minutes // 60 AS elapsed_hours
FROM ${representative_pair}
