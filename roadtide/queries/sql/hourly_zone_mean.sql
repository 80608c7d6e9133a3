SELECT t_1h, c_qu, c_ar, n, k FROM zone_means
