SELECT fetch_id, run_date, strftime(run_date, '%Y') AS year, strftime(run_date, '%m') AS month,
       strftime(run_date, '%d') AS day
FROM downloads WHERE kind = 'readings'
