SELECT stored.* EXCLUDE (run_date), c_qu, l_qu, c_ar, geom, geom_x_y
FROM stored LEFT JOIN (SELECT iu_ac, c_qu FROM lookup) USING (iu_ac)
LEFT JOIN zone_register USING (c_qu)
WHERE run_date = '2024-01-15'
