WITH $books, minutes AS (
    SELECT *, date_trunc('minute', event_ts) + to_minutes(unnest(range(32))) AS minute_ts FROM books
)
SELECT market_id, minute_ts, id AS snapshot_id, epoch_us(minute_ts) - epoch_us(event_ts) AS age_us,
    yes_bid, CAST(1 - no_bid AS DECIMAL(11, 4)) AS yes_ask
FROM minutes
WHERE age_us BETWEEN 0 AND 1800000000
QUALIFY row_number() OVER (PARTITION BY market_id, minute_ts ORDER BY event_ts DESC, id DESC) = 1
