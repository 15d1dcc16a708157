WITH met AS (
    SELECT sims.group_id, accessid, other, count(encounter_date) AS days,
           CASE WHEN other IS NOT NULL THEN primary_network_name IS NOT NULL END AS is_partner
    FROM (SELECT DISTINCT group_id, accessid FROM ${tag_positions}) AS sims
    LEFT JOIN ${encounters_each_way} USING (accessid)
    LEFT JOIN ${installed_members} AS members
        ON members.group_id = sims.group_id AND primary_network_name = other::VARCHAR
    GROUP BY ALL
)
SELECT group_id, accessid, other AS companion_accessid, met.days AS companion_days, is_partner,
       max(if(is_partner, met.days, 0)) OVER (PARTITION BY group_id, accessid) AS partner_days
FROM met
QUALIFY row_number() OVER (
    PARTITION BY group_id, accessid ORDER BY met.days DESC, is_partner DESC, other DESC) = 1
