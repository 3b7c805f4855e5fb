SELECT market_id, date_trunc('hour', event_ts) AS hour_ts,
    first(yes_price ORDER BY event_ts, id) AS open_price, max(yes_price) AS high_price,
    min(yes_price) AS low_price, last(yes_price ORDER BY event_ts, id) AS close_price,
    count(*) AS trade_count, CAST(sum(quantity) AS DECIMAL(28, 2)) AS volume,
    CAST(coalesce(sum(quantity) FILTER (taker_side = 'yes'), 0) AS DECIMAL(28, 2)) AS taker_yes_volume,
    sum(CAST(yes_price AS DECIMAL(20, 4)) * quantity) / nullif(volume, 0) AS vwap
FROM trades
GROUP BY market_id, hour_ts
