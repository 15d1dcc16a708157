-- Expression: a ping's longitude in [-180, 180).
CASE WHEN longitude >= -180 AND longitude < 180 THEN longitude
     ELSE longitude - 360 * floor((longitude + 180) / 360) END
