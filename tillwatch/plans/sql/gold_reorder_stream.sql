SELECT * EXCLUDE (total_cents) FROM reorder
