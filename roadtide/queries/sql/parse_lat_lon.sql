SELECT iu_ac, geo_point_2d, lat, lon FROM segments LEFT JOIN points USING (geo_point_2d)
