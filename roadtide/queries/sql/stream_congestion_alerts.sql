WITH red AS (
    SELECT iu_ac, ts, max(measure) AS peak,
           coalesce(ts - lag(ts) OVER (PARTITION BY iu_ac ORDER BY ts) > INTERVAL 1 HOUR, true) AS opens
    FROM typed WHERE iu_ac IS NOT NULL AND ts IS NOT NULL AND measure >= 50 GROUP BY iu_ac, ts
)
SELECT iu_ac, min(ts) AS first_ts, max(ts) AS last_ts, max(peak)::DOUBLE AS peak_k
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY iu_ac ORDER BY ts) AS jam FROM red)
GROUP BY iu_ac, jam HAVING last_ts >= first_ts + INTERVAL 2 HOURS
