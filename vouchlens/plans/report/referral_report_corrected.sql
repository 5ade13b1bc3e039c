SELECT * EXCLUDE reward_value FROM @corrected_rows
