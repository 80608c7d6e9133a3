SELECT DISTINCT iu_ac, geo_point_2d, c_qu FROM recent LEFT JOIN located USING (geo_point_2d)
