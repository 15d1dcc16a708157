SELECT *, ${map_point} AS geopoint FROM ${scan_positions}
