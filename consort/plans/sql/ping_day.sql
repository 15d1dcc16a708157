-- Expression: a ping's UTC day.
make_timestamp(epoch_us(gpsrecord_timestamp))::DATE
