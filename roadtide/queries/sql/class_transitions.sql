SELECT *, n / sum(n) OVER (PARTITION BY c_ar, risk_from) AS share
FROM (SELECT a.c_ar, a.risk AS risk_from, b.risk AS risk_to, count(*) AS n
      FROM zone_hours a
      JOIN zone_hours b ON a.c_qu = b.c_qu AND b.hour_start = a.hour_start + INTERVAL 1 HOUR
      WHERE a.c_ar IS NOT NULL GROUP BY ALL)
