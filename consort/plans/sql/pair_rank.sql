-- Expression: a pair's place among those of its group and period.
row_number() OVER (
    PARTITION BY group_id, month, period
    ORDER BY objectid_t1 DESC, ${pair_gap_micros}, noted_datetime_t1, noted_datetime_t2,
             objectid_t2 DESC, longitude_t1 NULLS LAST, latitude_t1 NULLS LAST,
             longitude_t2 NULLS LAST, latitude_t2 NULLS LAST)
