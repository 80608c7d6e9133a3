SELECT * EXCLUDE (run_date) FROM stored WHERE run_date = '2024-01-15'
