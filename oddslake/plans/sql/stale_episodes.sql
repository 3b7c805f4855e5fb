WITH windows AS (
    SELECT id, ticker, open_time, least(close_time, TIMESTAMPTZ '2025-12-24 18:00:00+00') AS end_ts
    FROM markets
    WHERE close_time IS NOT NULL AND open_time < end_ts
), points AS (
    SELECT ticker, end_ts, unnest([open_time, end_ts]) AS ts FROM windows
    UNION
    SELECT ticker, end_ts, ingest_ts
    FROM windows w
    JOIN orderbook_snapshots s ON s.market_id = w.id AND ingest_ts BETWEEN open_time AND end_ts
), pauses AS (
    SELECT ticker, end_ts, ts AS from_ts, lead(ts) OVER (PARTITION BY ticker ORDER BY ts) AS to_ts FROM points
)
SELECT ticker, from_ts, to_ts, epoch_us(to_ts) - epoch_us(from_ts) AS silent_us, to_ts < end_ts AS recovered
FROM pauses
WHERE silent_us > 1800000000
