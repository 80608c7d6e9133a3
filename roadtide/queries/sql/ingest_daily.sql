SELECT * EXCLUDE (year, month, day) FROM stored WHERE run_date = '2024-01-02'
