SELECT iu_ac, min(hour_start) AS first_hour, max(hour_start) AS last_hour, count(*)::INT AS n_hours, k
FROM (SELECT *,
             hour_start - to_hours(row_number() OVER (PARTITION BY iu_ac, k ORDER BY hour_start)) AS run
      FROM sensor_hours WHERE k IS NOT NULL)
GROUP BY iu_ac, k, run HAVING n_hours >= 6
