SELECT * EXCLUDE (total_cents) FROM kpi_all
