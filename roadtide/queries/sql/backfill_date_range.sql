SELECT * EXCLUDE (run_date) FROM stored WHERE run_date BETWEEN '2023-12-29' AND '2024-01-18'
