SELECT t_1h, c_qu, zone_means.c_ar, geom, k, risk FROM zone_means JOIN zone_register USING (c_qu)
