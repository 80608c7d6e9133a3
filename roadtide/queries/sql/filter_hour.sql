SELECT t_1h, c_qu, c_ar, n, k FROM zone_means WHERE t_1h = '2024-01-15T08:00:00+00:00'
