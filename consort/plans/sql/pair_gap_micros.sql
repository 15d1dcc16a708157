-- Expression: the absolute time between a pair's pings.
abs(epoch_us(noted_datetime_t1) - epoch_us(noted_datetime_t2))
