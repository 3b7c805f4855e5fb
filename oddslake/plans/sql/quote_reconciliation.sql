WITH $books, standing AS (
    FROM books QUALIFY id = max(id) OVER (PARTITION BY market_id, event_ts)
)
SELECT u.market_id, count(*) AS updates, count(*) - count(b.id) AS without_book,
    count(u.yes_bid - b.yes_bid) + count(u.no_bid - b.no_bid) AS compared,
    count(*) FILTER (u.yes_bid <> b.yes_bid) + count(*) FILTER (u.no_bid <> b.no_bid) AS mismatched,
    CAST(greatest(max(abs(u.yes_bid - b.yes_bid)), max(abs(u.no_bid - b.no_bid))) AS DECIMAL(11, 4)) AS max_difference
FROM market_updates u
ASOF LEFT JOIN standing b ON u.market_id = b.market_id AND u.event_ts >= b.event_ts
GROUP BY u.market_id
