WITH was AS ${previous_edition}, now AS ${representative_pair}
SELECT unnest(if(now.objectid_t1 IS NULL, was, now)),
       CASE WHEN was.objectid_t1 IS NULL THEN 'inserted' WHEN now.objectid_t1 IS NULL THEN 'deleted'
            WHEN was IS DISTINCT FROM now THEN 'updated' ELSE 'kept' END AS change_type
FROM was FULL JOIN now USING (group_id, month, period)
