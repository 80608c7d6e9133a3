SELECT c_ar, weekend, hour_of_day, n, k, median_k, risk
FROM (SELECT c_ar, isodow(ts) > 5 AS weekend, hour(ts)::INT AS hour_of_day, count(*) AS n,
             avg(measure) AS k, median(measure::DOUBLE) AS median_k
      FROM placed WHERE ts IS NOT NULL AND c_ar IS NOT NULL GROUP BY ALL)
JOIN classes ON lowest <= k AND k < beyond
