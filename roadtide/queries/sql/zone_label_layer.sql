SELECT c_qu, lat, lon
FROM zone_register JOIN points ON geom_x_y = geo_point_2d
WHERE c_qu IN (SELECT c_qu FROM zone_means)
