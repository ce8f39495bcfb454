SELECT * EXCLUDE (line_id) FROM history
