SELECT t_1h, c_qu, risk, colour FROM zone_means
