SELECT group_id, month, period, accessid, count(*) AS pings,
       (sum(count(*)) OVER (PARTITION BY group_id, month, period) - count(*))::BIGINT AS partner_pings
FROM ${tag_positions}
GROUP BY group_id, month, period, accessid
