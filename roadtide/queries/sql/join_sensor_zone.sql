SELECT iu_ac, t_1h, k, raw.geo_point_2d, c_qu FROM raw LEFT JOIN lookup USING (iu_ac)
