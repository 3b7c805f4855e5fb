WITH $books, asks AS (
    SELECT id,
        string_agg(pair, ', ' ORDER BY price DESC) FILTER (side = 'no') AS yes_pairs,
        string_agg(pair, ', ' ORDER BY price DESC) FILTER (side = 'yes') AS no_pairs
    FROM (SELECT *, concat('["', 1 - price, '", "', qty, '"]') AS pair FROM levels WHERE qty > 0)
    GROUP BY id
)
SELECT id, market_id, event_ts, yes_bid, no_bid,
    CAST(1 - no_bid AS DECIMAL(11, 4)) AS yes_ask, CAST(1 - yes_bid AS DECIMAL(11, 4)) AS no_ask,
    CAST(yes_ask - yes_bid AS DECIMAL(12, 4)) AS spread,
    concat('[', yes_pairs, ']') AS yes_asks, concat('[', no_pairs, ']') AS no_asks
FROM books
LEFT JOIN asks USING (id)
