SELECT iu_ac, first_hour, last_hour, datediff('hour', first_hour, last_hour) + 1 AS n_hours,
       (SELECT count(*) FROM sensor_hours h
        WHERE h.iu_ac = gaps.iu_ac AND hour_start BETWEEN first_hour AND last_hour) AS n_blank_hours
FROM (SELECT iu_ac, hour_start + INTERVAL 1 HOUR AS first_hour,
             lead(hour_start) OVER (PARTITION BY iu_ac ORDER BY hour_start) - INTERVAL 1 HOUR
                 AS last_hour
      FROM sensor_hours WHERE k IS NOT NULL) gaps
WHERE first_hour <= last_hour
