SELECT * EXCLUDE (zone_name, instant) FROM @current_members
