SELECT c_ar, window_start, window_start + INTERVAL 24 HOURS AS window_end,
       count(*) AS n, avg(measure) AS k, max(measure)::DOUBLE AS max_k
FROM (SELECT *, time_bucket(INTERVAL 6 HOURS, ts) - to_hours(unnest([0, 6, 12, 18])) AS window_start
      FROM placed WHERE ts IS NOT NULL AND c_ar IS NOT NULL)
GROUP BY c_ar, window_start
