SELECT raw.*, c_qu, l_qu, c_ar, geom, geom_x_y
FROM raw LEFT JOIN (SELECT iu_ac, c_qu FROM lookup) USING (iu_ac)
LEFT JOIN zone_register USING (c_qu)
