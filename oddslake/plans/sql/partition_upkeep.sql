WITH $facts, weeks AS (
    SELECT CAST(unnest(generate_series(least(min(week_start), DATE '2025-12-22'), DATE '2026-01-19', INTERVAL 7 DAY))
        AS DATE) AS week_start
    FROM facts
), expected AS (
    SELECT unnest(['market_updates', 'orderbook_snapshots', 'trades']) AS table_name, week_start FROM weeks
)
SELECT table_name, week_start, table_name || strftime(week_start, '_%G_w%V') AS partition_name,
    count(event_ts) AS row_count, row_count = 0 AS is_missing, week_start > DATE '2025-12-22' AS is_upcoming
FROM expected
LEFT JOIN facts USING (table_name, week_start)
GROUP BY table_name, week_start
