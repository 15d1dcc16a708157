SELECT accessid, started_at, ended_at, gap_seconds, distance_miles, speed_mph FROM ${legs_with_ends}
