SELECT feed_id, run_date,
       't_1h: [' || (run_date - 1) || 'T00:00:00+00:00 TO ' || run_date || 'T00:00:00+00:00]'
           AS range_query,
       'daily_data_' || run_date || '.csv' AS file_name,
       count(fetch_id) AS n_attempts, count(*) FILTER (verdict = 'good') = 0 AS needs_fetch
FROM (SELECT DISTINCT feed_id, DATE '2023-12-29' + unnest(range(21))::INT AS run_date
      FROM reading_exports)
LEFT JOIN downloads USING (feed_id, run_date)
GROUP BY feed_id, run_date
