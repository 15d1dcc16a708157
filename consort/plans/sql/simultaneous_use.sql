WITH online AS (
    -- Each ping's hour, cut short where the SIM's next ping takes over.
    SELECT group_id, epoch_us(gpsrecord_timestamp) AS since,
           least(since + 3600000000, epoch_us(lead(gpsrecord_timestamp) OVER (
               PARTITION BY group_id, accessid ORDER BY gpsrecord_timestamp))) AS until,
           epoch_us(month + INTERVAL 1 MONTH) AS month_end
    FROM ${tag_positions}
), changes AS (
    SELECT group_id, instant, sum(change) AS change
    FROM (SELECT group_id, unnest([since, until, month_end]) AS instant, unnest([1, -1, 0]) AS change
          FROM online)
    GROUP BY ALL
), stretches AS (
    SELECT group_id, date_trunc('month', make_timestamp(instant))::DATE AS month,
           lead(instant) OVER in_time - instant AS micros, sum(change) OVER in_time AS sims
    FROM changes
    WINDOW in_time AS (PARTITION BY group_id ORDER BY instant)
)
SELECT group_id, month, sum(micros) / 1e6 AS online_seconds,
       sum(if(sims > 1, micros, 0)) / 1e6 AS shared_seconds, max(sims)::BIGINT AS peak_sims
FROM stretches
WHERE sims > 0 AND month <= ${last_month}
GROUP BY ALL
