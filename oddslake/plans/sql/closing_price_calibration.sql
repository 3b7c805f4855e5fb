WITH closing AS (
    SELECT series_ticker, yes_price AS price, if(s.result = 'yes', 1, 0) AS outcome
    FROM markets m
    JOIN settlements s ON s.market_id = m.id AND s.result IN ('yes', 'no')
    JOIN trades t ON t.market_id = m.id AND t.event_ts <= m.close_time
    QUALIFY row_number() OVER (PARTITION BY m.id ORDER BY t.event_ts DESC, t.id DESC) = 1
)
SELECT series_ticker, CAST(least(greatest(floor(10 * price), 0), 9) AS INT) AS bucket, count(*) AS market_count,
    count(*) FILTER (outcome = 1) AS yes_count, sum(price) / count(*) AS mean_price,
    sum(CAST(price - outcome AS DECIMAL(20, 4)) * (price - outcome)) / count(*) AS brier
FROM closing
GROUP BY ALL
