SELECT feed_id, ts, iu_ac, t_1h, k, geo_point_2d
FROM downloaded_readings WHERE ts >= '2023-12-30 06:00:00' AND ts < '2024-01-15 12:30:00'
