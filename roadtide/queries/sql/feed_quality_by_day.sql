SELECT reading_date, count(*) AS n_rows, count(DISTINCT iu_ac) AS n_sensors,
       count(*) - count(DISTINCT (iu_ac, t_1h, k, geo_point_2d)) AS n_repeats,
       count(*) FILTER (measure IS NULL) AS n_no_measure,
       count(*) FILTER (received_at > ts + INTERVAL 24 HOURS) AS n_late,
       count(*) FILTER (coalesce(times, 0) = 0) AS n_unplaced,
       count(*) FILTER (times > 1) AS n_multiplied
FROM typed LEFT JOIN (SELECT iu_ac, count(c_qu) AS times FROM lookup GROUP BY ALL) USING (iu_ac)
GROUP BY reading_date
