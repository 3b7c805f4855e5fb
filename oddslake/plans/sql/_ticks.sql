tick_counts AS (
    SELECT to_timestamp(tick * 30) AS tick_ts, count(*) AS requests,
        count(*) FILTER (status_code >= 400) AS failures, count(*) FILTER (status_code = 429) AS rate_limited
    FROM (
        SELECT status_code, ts, unnest(range(epoch_us(ts) // 30000000 - 1, epoch_us(ts) // 30000000 + 122)) AS tick
        FROM (SELECT DISTINCT request_no, ts, status_code FROM request_records)
    )
    WHERE tick * 30000000 - epoch_us(ts) BETWEEN 0 AND 3600000000
    GROUP BY tick
), ticks AS (
    SELECT *,
        CASE WHEN 10 * failures > requests THEN 'error' WHEN 20 * failures > requests THEN 'warning' ELSE 'ok' END
            AS failure_level,
        CASE WHEN rate_limited > 50 THEN 'error' WHEN rate_limited > 0 THEN 'warning' ELSE 'ok' END
            AS rate_limit_level
    FROM tick_counts
)
