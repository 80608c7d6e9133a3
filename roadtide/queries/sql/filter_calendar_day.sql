SELECT run_date, iu_ac, t_1h, k, ts, ts = reading_date AS in_two_runs FROM typed WHERE ts IS NOT NULL
UNION ALL
SELECT reading_date, iu_ac, t_1h, k, ts, true FROM typed WHERE ts = reading_date
