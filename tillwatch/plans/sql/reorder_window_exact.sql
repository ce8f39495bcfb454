SELECT * EXCLUDE (total_cents) FROM reorder_all
