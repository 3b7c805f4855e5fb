WITH $facts, dated AS (
    SELECT *, CAST(ingest_ts AT TIME ZONE 'UTC' AS DATE) AS ingest_day,
        count(*) OVER (PARTITION BY table_name, ingest_day, market_id) AS market_rows
    FROM facts
)
SELECT table_name, ingest_day, count(*) AS rows_added, count(DISTINCT market_id) AS market_count,
    max(market_rows) AS busiest_market_rows, count(*) FILTER (week_start + 7 <= ingest_day) AS late_rows,
    CAST(sum(count(*)) OVER (PARTITION BY table_name ORDER BY ingest_day) AS BIGINT) AS rows_total
FROM dated
GROUP BY table_name, ingest_day
