SELECT t.id, m.ticker, row_number() OVER (PARTITION BY market_id ORDER BY event_ts, t.id) AS trade_no,
    event_ts, yes_price, no_price, quantity, taker_side
FROM trades t
JOIN markets m ON m.id = t.market_id
WHERE event_ts >= TIMESTAMPTZ '2025-12-24 00:00:00+00'
