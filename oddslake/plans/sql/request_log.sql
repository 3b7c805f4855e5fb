WITH $requests
SELECT request_no, run_id, ts, endpoint, coalesce(method, 'GET') AS method, status_code, latency_ms,
    coalesce(retry_count, 0) AS retry_count, coalesce(status_code = 429, false) AS rate_limited, error_message
FROM requests
WHERE url <> ''
