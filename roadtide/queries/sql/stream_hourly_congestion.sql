SELECT c_qu, hour_start, n, k, risk FROM zone_hours
