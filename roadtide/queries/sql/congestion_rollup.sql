SELECT CASE grouping(c_ar, c_qu) WHEN 0 THEN 'zone' WHEN 1 THEN 'district' ELSE 'city' END AS grain,
       c_ar, c_qu, reading_date, count(*) AS n, avg(measure) AS k, max(measure)::DOUBLE AS max_k
FROM placed WHERE ts IS NOT NULL
GROUP BY ROLLUP (c_ar, c_qu), ROLLUP (reading_date) HAVING n > 0
