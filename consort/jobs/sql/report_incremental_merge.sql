-- A row last changes on the day by which both pings of its final pair have been loaded.
WITH first_loads AS (
    SELECT (accessid, gpsrecord_timestamp, longitude, latitude) AS ping,
           min(coalesce(make_timestamp(epoch_us(loaded_at))::DATE, DATE '0001-01-01')) AS day
    FROM positions
    GROUP BY ALL
)
SELECT report.*,
       if(greatest(a.day, b.day) >= (SELECT run_month FROM settings), greatest(a.day, b.day), NULL)
           AS changed_on
FROM ${representative_pair} AS report
JOIN first_loads AS a
    ON a.ping IS NOT DISTINCT FROM (objectid_t1, noted_datetime_t1, longitude_t1, latitude_t1)
JOIN first_loads AS b
    ON b.ping IS NOT DISTINCT FROM (objectid_t2, noted_datetime_t2, longitude_t2, latitude_t2)
