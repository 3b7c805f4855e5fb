WITH $books, old_levels AS (
    SELECT next_id AS id, side, price, qty
    FROM levels
    JOIN (SELECT id, lead(id) OVER (PARTITION BY market_id ORDER BY ingest_ts, id) AS next_id FROM books) USING (id)
)
SELECT id AS snapshot_id, side, price, market_id, event_ts, old_levels.qty AS old_qty, levels.qty AS new_qty
FROM old_levels
FULL JOIN levels USING (id, side, price)
JOIN books USING (id)
WHERE old_qty IS DISTINCT FROM new_qty
