SELECT feed_id, run_date, fetch_id, good, n_bytes, digest AS sha256
FROM (SELECT DISTINCT feed_id, run_date FROM downloads WHERE run_date IS NOT NULL)
LEFT JOIN (
    SELECT feed_id, run_date, fetch_id, verdict = 'good' AS good, octet_length(body) AS n_bytes, sha256(body) AS digest
    FROM downloads WHERE http_status = 200 AND octet_length(body) > 0
    QUALIFY row_number() OVER (PARTITION BY feed_id, run_date ORDER BY good DESC, fetched_at DESC, fetch_id DESC) = 1
) USING (feed_id, run_date)
