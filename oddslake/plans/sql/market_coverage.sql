WITH $facts
SELECT ticker, status,
    (SELECT count(*) FROM orderbook_snapshots f WHERE f.market_id = m.id) AS snapshots,
    (SELECT count(*) FROM trades f WHERE f.market_id = m.id) AS trade_count,
    (SELECT count(*) FROM market_updates f WHERE f.market_id = m.id) AS updates,
    (SELECT count(*) FROM quality_events f WHERE f.market_id = m.id) AS quality_event_count,
    (SELECT max(f.ingest_ts) FROM facts f WHERE f.market_id = m.id) AS last_ingest_ts,
    CASE WHEN s.id IS NULL AND status = 'finalized' THEN 'missing' WHEN s.id IS NULL THEN 'pending'
         WHEN m.result NOT IN ('', s.result) THEN 'conflict' ELSE 'settled' END AS settlement_state
FROM markets m
LEFT JOIN settlements s ON s.market_id = m.id
