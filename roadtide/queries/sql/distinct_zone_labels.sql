SELECT DISTINCT geom_x_y, c_qu FROM zone_means JOIN zone_register USING (c_qu)
