SELECT DISTINCT iu_ac, ts, k, geo_point_2d FROM typed WHERE iu_ac IS NOT NULL AND ts IS NOT NULL
