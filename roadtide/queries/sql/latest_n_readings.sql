SELECT ts, iu_ac, t_1h, k, geo_point_2d FROM typed WHERE ts IS NOT NULL
ORDER BY ts DESC, iu_ac, t_1h, k, geo_point_2d LIMIT 10000
