SELECT c_qu, hour_start, k, (count(*) OVER last_day)::INT AS n_hours,
       avg(k) OVER last_day AS mean_24h, max(k) OVER last_day AS max_24h
FROM zone_hours
WINDOW last_day AS (PARTITION BY c_qu ORDER BY hour_start RANGE INTERVAL 23 HOURS PRECEDING)
