WITH $books, standing AS (
    FROM books QUALIFY id = max(id) OVER (PARTITION BY market_id, event_ts)
)
SELECT t.id, t.market_id, t.event_ts, yes_price, b.id AS snapshot_id,
    epoch_us(t.event_ts) - epoch_us(b.event_ts) AS book_age_us, yes_bid, CAST(1 - no_bid AS DECIMAL(11, 4)) AS yes_ask,
    CASE WHEN yes_bid IS NULL OR yes_ask IS NULL THEN 'no_quote' WHEN yes_price = yes_ask THEN 'at_ask'
         WHEN yes_price = yes_bid THEN 'at_bid' WHEN yes_bid < yes_price AND yes_price < yes_ask THEN 'inside'
         ELSE 'outside' END AS placement
FROM trades t
ASOF LEFT JOIN standing b ON t.market_id = b.market_id AND t.event_ts >= b.event_ts
