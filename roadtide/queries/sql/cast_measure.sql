SELECT iu_ac, t_1h, k, geo_point_2d, measure::DOUBLE AS measure FROM typed
