SELECT ['market', 'event', 'series', 'total'][1 + bit_count(grouping(m.series_ticker, m.event_ticker, m.ticker))]
        AS grain,
    coalesce(m.series_ticker, '') AS series_ticker, coalesce(m.event_ticker, '') AS event_ticker,
    coalesce(m.ticker, '') AS ticker, count(DISTINCT m.id) AS market_count, count(*) AS trade_count,
    CAST(sum(quantity) AS DECIMAL(28, 2)) AS volume,
    CAST(coalesce(sum(quantity) FILTER (is_block_trade), 0) AS DECIMAL(28, 2)) AS block_volume,
    CAST(sum(CAST(quantity AS DECIMAL(20, 2))
        * CASE taker_side WHEN 'yes' THEN yes_price WHEN 'no' THEN no_price ELSE 0 END) AS DECIMAL(38, 6))
        AS taker_dollars
FROM trades t
JOIN markets m ON m.id = t.market_id
GROUP BY ROLLUP (m.series_ticker, m.event_ticker, m.ticker)
HAVING count(*) > 0
