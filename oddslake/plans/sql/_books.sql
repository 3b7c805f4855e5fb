levels AS (
    SELECT id, side, level.price AS price, arg_max(level.qty, position) AS qty
    FROM (
        SELECT id, 'yes' AS side, unnest(yes_bids) AS level, generate_subscripts(yes_bids, 1) AS position
        FROM orderbook_snapshots
        UNION ALL
        SELECT id, 'no', unnest(no_bids), generate_subscripts(no_bids, 1) FROM orderbook_snapshots
    )
    WHERE level.price IS NOT NULL AND level.qty IS NOT NULL
    GROUP BY ALL
), books AS (
    SELECT id, market_id, event_ts, ingest_ts, checksum,
        concat('[', string_agg(pair, ', ' ORDER BY price DESC) FILTER (side = 'yes'), ']') AS yes_text,
        concat('[', string_agg(pair, ', ' ORDER BY price DESC) FILTER (side = 'no'), ']') AS no_text,
        max(price) FILTER (side = 'yes' AND qty > 0) AS yes_bid,
        max(price) FILTER (side = 'no' AND qty > 0) AS no_bid,
        coalesce(sum(qty) FILTER (qty > 0), 0) AS depth
    FROM orderbook_snapshots
    LEFT JOIN (SELECT *, concat('["', price, '", "', qty, '"]') AS pair FROM levels) USING (id)
    GROUP BY id, market_id, event_ts, ingest_ts, checksum
)
