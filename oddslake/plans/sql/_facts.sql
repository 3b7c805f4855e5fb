facts AS (
    SELECT *, CAST(date_trunc('week', event_ts AT TIME ZONE 'UTC') AS DATE) AS week_start
    FROM (
        SELECT 'market_updates' AS table_name, market_id, event_ts, ingest_ts FROM market_updates
        UNION ALL SELECT 'orderbook_snapshots', market_id, event_ts, ingest_ts FROM orderbook_snapshots
        UNION ALL SELECT 'trades', market_id, event_ts, ingest_ts FROM trades
    )
)
