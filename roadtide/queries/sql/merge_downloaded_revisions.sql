WITH incoming AS (
    SELECT iu_ac, ts, measure FROM records JOIN instants USING (t_1h) JOIN measures USING (k)
    WHERE kind = 'readings' AND NOT broken AND iu_ac IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY iu_ac, ts
                               ORDER BY fetched_at DESC, fetch_id DESC, record_no DESC) = 1
)
SELECT iu_ac, ts, s.measure::DOUBLE AS k_before, coalesce(i.measure, s.measure)::DOUBLE AS k,
       CASE WHEN s.received_at IS NULL THEN 'inserted' WHEN i.measure IS NULL THEN 'kept'
            WHEN s.measure = i.measure THEN 'unchanged' ELSE 'updated' END AS outcome
FROM latest_versions s FULL JOIN incoming i USING (iu_ac, ts)
