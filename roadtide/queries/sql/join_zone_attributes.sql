SELECT iu_ac, t_1h, k, raw.geo_point_2d, c_qu, l_qu, zone_register.c_ar, geom, geom_x_y
FROM raw LEFT JOIN lookup USING (iu_ac) LEFT JOIN zone_register USING (c_qu)
