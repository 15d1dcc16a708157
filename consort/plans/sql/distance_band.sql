-- Expression: the band of a pair's distance.
CASE WHEN distance_miles <= 1 THEN 'together' WHEN distance_miles <= 50 THEN 'near'
     WHEN distance_miles > 50 THEN 'far' ELSE 'unknown' END
