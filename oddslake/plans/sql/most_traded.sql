SELECT ticker, CAST(row_number() OVER (ORDER BY count(*) DESC, ticker) AS INT) AS rank_no,
    count(*) AS trade_count, max(event_ts) AS last_trade_ts
FROM trades
GROUP BY ticker
QUALIFY rank_no <= 10
