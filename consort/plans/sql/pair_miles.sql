-- Expression: miles between the _t1 and _t2 positions, or null if either is invalid.
CASE WHEN isfinite(longitude_t1) AND abs(latitude_t1) <= 90
      AND isfinite(longitude_t2) AND abs(latitude_t2) <= 90
THEN 0.00062137 * 6371008.8 * 2 * asin(sqrt(least(1,
       pow(sin(radians(latitude_t2 - latitude_t1) / 2), 2)
       + cos(radians(latitude_t1)) * cos(radians(latitude_t2))
         * pow(sin(radians(longitude_t2 - longitude_t1) / 2), 2))))
END
