SELECT iu_ac, t_1h, ts FROM typed
