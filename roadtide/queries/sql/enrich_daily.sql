SELECT c_qu, stored.* EXCLUDE (run_date), l_qu, c_ar, geom, geom_x_y
FROM stored
LEFT JOIN (
    SELECT iu_ac, c_qu
    FROM (SELECT DISTINCT iu_ac, geo_point_2d FROM recent) LEFT JOIN located USING (geo_point_2d)
) USING (iu_ac)
LEFT JOIN zone_register USING (c_qu)
WHERE run_date = '2024-01-17'
