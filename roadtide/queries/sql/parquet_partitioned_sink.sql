SELECT * EXCLUDE (run_date) FROM stored
