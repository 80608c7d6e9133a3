WITH taken AS (FROM winning_records WHERE kind = 'readings'),
positions AS (SELECT DISTINCT iu_ac, geo_point_2d FROM taken WHERE NOT broken)
SELECT feed_id, record_no, broken, iu_ac, road_name, t_1h, flow, k, geo_point_2d, note, other_fields,
       strftime(run_date, '%Y') AS year, strftime(run_date, '%m') AS month, strftime(run_date, '%d') AS day,
       c_qu, l_qu, c_ar, geom, geom_x_y
FROM (SELECT * EXCLUDE (c_qu, l_qu, c_ar, geom, geom_x_y) FROM taken)
LEFT JOIN (SELECT iu_ac, c_qu FROM positions LEFT JOIN located USING (geo_point_2d)) USING (iu_ac)
LEFT JOIN zone_register USING (c_qu)
