WITH stages (status, stage) AS (
    VALUES ('initialized', 0), ('active', 1), ('inactive', 1), ('closed', 2), ('determined', 3), ('disputed', 4),
        ('amended', 5), ('finalized', 6)
), steps AS (
    SELECT market_id, event_ts, status AS to_status,
        lag(status) OVER (PARTITION BY market_id ORDER BY event_ts, id) AS from_status
    FROM market_updates
    WHERE status IS NOT NULL
)
SELECT from_status, to_status,
    CASE WHEN f.stage IS NULL OR t.stage IS NULL THEN 'unknown' WHEN t.stage < f.stage THEN 'backward'
         ELSE 'allowed' END AS verdict,
    count(*) AS transitions, count(DISTINCT market_id) AS market_count, max(event_ts) AS last_ts
FROM steps
LEFT JOIN stages f ON f.status = from_status
LEFT JOIN stages t ON t.status = to_status
WHERE from_status <> to_status
GROUP BY ALL
