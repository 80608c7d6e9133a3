SELECT feed_id, run_date, fetch_id, count(record_no) AS n_records, avg(measure) AS k
FROM winners LEFT JOIN (FROM records WHERE NOT broken) USING (kind, fetch_id, feed_id)
LEFT JOIN measures USING (k)
WHERE kind = 'readings' GROUP BY ALL
