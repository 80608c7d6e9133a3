SELECT run_date, count(*) FILTER (received_at < '2024-01-15 12:30:00') AS n_before,
       count(*) - n_before AS n_added, count(*) AS n_after, n_added > 0 AS touched
FROM stored GROUP BY run_date
