SELECT fetch_id, d.feed_id, run_date, verdict,
       if(verdict = 'good', count(record_no), NULL) AS n_records,
       if(verdict = 'good', count(*) FILTER (broken), NULL) AS n_broken
FROM downloads d LEFT JOIN records USING (kind, fetch_id)
WHERE kind = 'readings'
GROUP BY fetch_id, d.feed_id, run_date, verdict
