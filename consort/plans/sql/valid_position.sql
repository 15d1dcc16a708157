-- Expression: whether a ping's position is valid.
coalesce(isfinite(longitude) AND latitude BETWEEN -90 AND 90, false)
