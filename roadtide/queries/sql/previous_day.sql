SELECT iu_ac, ts, ts - INTERVAL 1 DAY AS day_before FROM typed WHERE ts IS NOT NULL
