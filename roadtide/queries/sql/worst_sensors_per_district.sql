SELECT c_ar, row_number() OVER (PARTITION BY c_ar ORDER BY n_congested DESC, iu_ac)::INT AS rank_no,
       iu_ac, n_hours, n_congested
FROM (SELECT iu_ac, count(k) AS n_hours, count(*) FILTER (k >= 30) AS n_congested
      FROM sensor_hours GROUP BY ALL)
JOIN (SELECT DISTINCT iu_ac, c_ar FROM lookup WHERE c_ar IS NOT NULL) USING (iu_ac)
WHERE n_congested > 0 QUALIFY rank_no <= 5
