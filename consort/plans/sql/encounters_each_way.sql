SELECT unnest([high_accessid, low_accessid]) AS accessid,
       unnest([low_accessid, high_accessid]) AS other, encounter_date
FROM ${close_encounters}
