WITH dated AS (
    SELECT *, CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS event_day,
        date_trunc('week', event_day) <= DATE '2022-12-24' AS is_archived
    FROM trades
)
SELECT CAST(date_trunc('month', event_day) AS DATE) AS month_start, count(*) FILTER (is_archived) AS archived_trades,
    count(*) FILTER (NOT is_archived) AS live_trades, count(DISTINCT market_id) AS market_count,
    CAST(sum(quantity) AS DECIMAL(28, 2)) AS volume
FROM dated
GROUP BY ALL
