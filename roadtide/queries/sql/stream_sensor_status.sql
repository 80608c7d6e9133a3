SELECT iu_ac, count(*) AS n_rows, max(received_at) AS last_received,
       max(ts) FILTER (measure IS NOT NULL) AS last_ts,
       first(measure::DOUBLE ORDER BY ts DESC, received_at DESC, measure DESC)
           FILTER (ts IS NOT NULL AND measure IS NOT NULL) AS last_k
FROM typed WHERE iu_ac IS NOT NULL GROUP BY iu_ac
