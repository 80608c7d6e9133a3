SELECT iu_ac, t_1h, k, geo_point_2d FROM raw WHERE k IS NOT NULL
