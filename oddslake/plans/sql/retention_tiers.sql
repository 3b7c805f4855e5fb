WITH $facts
SELECT table_name, week_start,
    CASE WHEN week_start <= DATE '2022-12-24' THEN 'archive' WHEN week_start <= DATE '2024-12-24' THEN 'cold'
         ELSE 'live' END AS tier,
    count(*) AS row_count, CAST(sum(count(*)) OVER (PARTITION BY table_name, tier) AS BIGINT) AS tier_rows
FROM facts
GROUP BY table_name, week_start
