SELECT iu_ac, t_1h, k, raw.geo_point_2d, c_qu FROM raw JOIN lookup USING (iu_ac)
WHERE t_1h IS NOT NULL AND c_qu IS NOT NULL
