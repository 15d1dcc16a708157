WITH sent AS (
    SELECT accessid, month, count(*) AS pings,
           min(gpsrecord_timestamp) AS first_ping, max(gpsrecord_timestamp) AS last_ping
    FROM ${positions_by_period}
    WHERE accessid IS NOT NULL
    GROUP BY ALL
), listings AS (
    SELECT primary_network_name, status, date_trunc('month', view_month)::DATE AS listed_in
    FROM subscriptions
)
SELECT accessid, month, pings, first_ping, last_ping,
       CASE WHEN bool_or(listed_in = month) THEN 'not_active'
            WHEN count(primary_network_name) > 0 THEN 'not_listed' ELSE 'unknown' END AS reason,
       max(listed_in) FILTER (status = 'Active' AND listed_in < month) AS last_active_month
FROM sent LEFT JOIN listings ON accessid::VARCHAR = primary_network_name
GROUP BY accessid, month, pings, first_ping, last_ping
HAVING count(*) FILTER (status = 'Active' AND listed_in = month) = 0
