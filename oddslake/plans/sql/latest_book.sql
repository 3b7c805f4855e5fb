WITH $books
SELECT ticker, b.id AS snapshot_id, event_ts, yes_text AS yes_bids, no_text AS no_bids
FROM books b
JOIN markets m ON m.id = b.market_id
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY event_ts DESC, b.id DESC) = 1
