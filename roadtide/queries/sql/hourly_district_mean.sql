SELECT t_1h, c_ar, n, n_zones, k, risk
FROM (SELECT t_1h, c_ar, count(*) AS n, count(DISTINCT c_qu) AS n_zones, avg(measure) AS k
      FROM placed WHERE t_1h IS NOT NULL AND c_ar IS NOT NULL GROUP BY ALL)
JOIN classes ON lowest <= k AND k < beyond
