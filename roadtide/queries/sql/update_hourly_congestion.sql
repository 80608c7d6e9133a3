WITH earlier AS (
    SELECT c_qu, hour_start, n AS n_before, risk AS risk_before
    FROM (SELECT c_qu, hour_start, count(*) AS n, avg(measure) AS k
          FROM placed WHERE received_at < '2024-01-15 12:30:00' GROUP BY ALL)
    JOIN classes ON lowest <= k AND k < beyond
)
SELECT c_qu, hour_start, n, k, risk, risk_before,
       CASE WHEN n_before IS NULL THEN 'inserted' WHEN n > n_before THEN 'updated' ELSE 'kept' END
           AS outcome
FROM zone_hours LEFT JOIN earlier USING (c_qu, hour_start)
