SELECT a.c_qu, a.reading_date, count(*)::INT AS n_hours, avg(a.k) AS k_now,
       avg(b.k) AS k_week_before, if(k_week_before > 0, k_now / k_week_before, NULL) AS ratio
FROM zone_hours a
JOIN zone_hours b ON a.c_qu = b.c_qu AND b.hour_start = a.hour_start - INTERVAL 168 HOURS
GROUP BY a.c_qu, a.reading_date
