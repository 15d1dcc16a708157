WITH on_time AS ${on_time_pings}
SELECT group_id, moment AS alert_time, if(miles > 50, 'separated', 'rejoined') AS alert_type,
       miles AS distance_miles
FROM (WITH positions AS (FROM on_time) FROM ${pair_moments})
WHERE miles > 50 OR miles <= 1
QUALIFY alert_type <> lag(alert_type, 1, 'rejoined') OVER (PARTITION BY group_id ORDER BY moment)
