WITH $facts
SELECT table_name, week_start, table_name || strftime(week_start, '_%G_w%V') AS partition_name,
    count(*) AS row_count, count(DISTINCT market_id) AS market_count,
    min(event_ts) AS first_event_ts, max(event_ts) AS last_event_ts
FROM facts
GROUP BY ALL
