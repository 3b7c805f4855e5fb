WITH intervals AS (
    SELECT id AS update_id, market_id, lag(event_ts) OVER polled AS from_ts, event_ts AS to_ts,
        CAST(volume - lag(volume) OVER polled AS DECIMAL(28, 2)) AS reported
    FROM market_updates
    WHERE volume IS NOT NULL
    WINDOW polled AS (PARTITION BY market_id ORDER BY event_ts, id)
)
SELECT i.*, CAST(coalesce(sum(quantity), 0) AS DECIMAL(28, 2)) AS captured, count(t.id) AS trade_count,
    CAST(reported - captured AS DECIMAL(28, 2)) AS shortfall
FROM intervals i
LEFT JOIN trades t ON t.market_id = i.market_id AND t.event_ts > from_ts AND t.event_ts <= to_ts
GROUP BY update_id, i.market_id, from_ts, to_ts, reported
HAVING reported <> captured
