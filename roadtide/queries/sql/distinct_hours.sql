SELECT DISTINCT t_1h FROM zone_means
