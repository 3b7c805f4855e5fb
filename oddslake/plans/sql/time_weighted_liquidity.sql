WITH $books, standing AS (
    SELECT market_id, depth, CAST(1 - yes_bid - no_bid AS DECIMAL(20, 4)) AS spread,
        coalesce(epoch_us(lead(event_ts) OVER (PARTITION BY market_id ORDER BY event_ts, id)) - epoch_us(event_ts), 0)
            AS stood_us
    FROM books
)
SELECT market_id, CAST(sum(stood_us) AS BIGINT) AS covered_us,
    CAST(coalesce(sum(stood_us) FILTER (spread IS NOT NULL), 0) AS BIGINT) AS two_sided_us,
    sum(spread * stood_us) / nullif(two_sided_us, 0) AS mean_spread,
    sum(depth * stood_us) / nullif(covered_us, 0) AS mean_depth
FROM standing
GROUP BY market_id
