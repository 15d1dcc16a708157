WITH early_positions AS (
    FROM positions WHERE loaded_at IS NULL OR loaded_at < TIMESTAMPTZ '2024-02-01 00:00:00+00'
), early AS (
    WITH positions AS (FROM early_positions) FROM ${representative_pair}
)
SELECT group_id, month, period, if(early.objectid_t1 IS NULL, 'added', 'replaced') AS change_type,
       early.between_two_accessid_minutes AS old_minutes, early.distance_miles AS old_miles,
       late.between_two_accessid_minutes AS new_minutes, late.distance_miles AS new_miles
FROM ${representative_pair} AS late LEFT JOIN early USING (group_id, month, period)
WHERE early IS DISTINCT FROM late
