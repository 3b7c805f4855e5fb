SELECT ticker, row_number() OVER (ORDER BY close_time NULLS LAST, ticker) AS rank_no, title, status, close_time
FROM markets
WHERE status IN ('active', 'initialized')
    AND series_ticker IN (SELECT ticker FROM market_series WHERE category = 'esports')
