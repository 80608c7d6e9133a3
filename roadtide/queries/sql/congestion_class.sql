SELECT iu_ac, t_1h, k, risk FROM typed JOIN classes ON lowest <= measure AND measure < beyond
