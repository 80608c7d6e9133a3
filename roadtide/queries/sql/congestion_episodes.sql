SELECT c_qu, min(hour_start) AS first_hour, max(hour_start) AS last_hour,
       count(*)::INT AS n_hours, max(k) AS peak_k
FROM (SELECT *, hour_start - to_hours(row_number() OVER (PARTITION BY c_qu ORDER BY hour_start)) AS run
      FROM zone_hours WHERE risk >= 2)
GROUP BY c_qu, run HAVING n_hours >= 3
