WITH tagged AS ${tag_positions}, gaps AS (
    WITH settings AS (SELECT 240 AS band_minutes)
    SELECT group_id, (group_id, month, period) AS report_row, ${pair_gap_micros} AS gap
    FROM ${pairs_of_tagged}
    WHERE objectid_t1 > objectid_t2
)
SELECT band_minutes, count(gap) AS pairs, count(DISTINCT report_row) AS report_rows,
       count(DISTINCT group_id) AS paired_groups
FROM (SELECT unnest([5, 15, 30, 60, 120, 240])::BIGINT AS band_minutes)
LEFT JOIN gaps ON gap <= band_minutes * 60000000
GROUP BY ALL
