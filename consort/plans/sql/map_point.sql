-- Expression: a ping's position as well-known text.
CASE WHEN ${valid_position}
THEN printf('POINT(%.6f %.6f)', if(longitude = 180, 180, ${wrapped_longitude}) + 0.0, latitude + 0.0)
END
