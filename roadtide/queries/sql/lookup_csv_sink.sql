SELECT iu_ac, geo_point_2d, c_qu FROM lookup
