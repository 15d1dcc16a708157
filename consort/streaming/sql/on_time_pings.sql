FROM positions
WHERE epoch_us(loaded_at) - epoch_us(gpsrecord_timestamp) BETWEEN 0 AND 48 * 3600000000
