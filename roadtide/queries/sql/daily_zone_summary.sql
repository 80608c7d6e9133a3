SELECT c_qu, reading_date, count(*)::INT AS n_hours, avg(k) AS mean_k, max(k) AS peak_k,
       first(hour(hour_start) ORDER BY k DESC, hour_start)::INT AS peak_hour,
       (count(*) FILTER (risk >= 2))::INT AS n_congested
FROM zone_hours GROUP BY ALL
