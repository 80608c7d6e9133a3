SELECT iu_ac, geo_point_2d, c_qu, c_ar, coalesce(n_matches, 0) AS n_matches
FROM segments LEFT JOIN located USING (geo_point_2d)
