SELECT * EXCLUDE (file_name, landed_on, is_blank, object) FROM feed WHERE NOT is_blank
