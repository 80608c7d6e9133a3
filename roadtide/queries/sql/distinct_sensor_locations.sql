SELECT DISTINCT iu_ac, geo_point_2d FROM raw
