SELECT ticker, CAST(row_number() OVER (ORDER BY max(s.ingest_ts) DESC, ticker) AS INT) AS rank_no,
    count(*) AS snapshots, max(s.ingest_ts) AS latest_ingest_ts
FROM markets m
JOIN orderbook_snapshots s ON s.market_id = m.id
GROUP BY ticker
QUALIFY rank_no <= 10
