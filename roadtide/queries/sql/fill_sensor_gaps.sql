WITH known AS (
    SELECT *, datediff('hour', hour_start, lead(hour_start) OVER in_time) AS span,
           lead(k) OVER in_time AS next_k
    FROM sensor_hours WHERE k IS NOT NULL
    WINDOW in_time AS (PARTITION BY iu_ac ORDER BY hour_start)
)
SELECT iu_ac, hour_start, k, false AS filled FROM known
UNION ALL
SELECT iu_ac, hour_start + to_hours(step), (k * (span - step) + next_k * step) / span, true
FROM (SELECT *, unnest(range(1, span)) AS step FROM known WHERE span <= 4)
