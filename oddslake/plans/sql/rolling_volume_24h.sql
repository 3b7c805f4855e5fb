SELECT id, market_id, event_ts, count(*) OVER last_day AS trades_24h,
    CAST(sum(quantity) OVER last_day AS DECIMAL(28, 2)) AS volume_24h,
    sum(CAST(yes_price AS DECIMAL(20, 4)) * quantity) OVER last_day / nullif(volume_24h, 0) AS vwap_24h
FROM trades
WINDOW last_day AS (PARTITION BY market_id ORDER BY epoch_us(event_ts) RANGE 86399999999 PRECEDING)
