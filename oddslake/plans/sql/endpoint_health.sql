WITH $requests
SELECT CASE WHEN endpoint SIMILAR TO '/markets/[^/]+/orderbook' THEN '/markets/*/orderbook'
            WHEN endpoint SIMILAR TO '/events/[^/]+' THEN '/events/*' ELSE endpoint END AS endpoint_class,
    date_trunc('hour', ts) AS hour_ts,
    count(*) AS requests,
    count(*) FILTER (status_code >= 400) AS failures,
    count(*) FILTER (status_code = 429) AS rate_limited,
    count(*) FILTER (status_code IS NULL) AS no_reply,
    failures / count(*) AS failure_rate,
    CASE WHEN 10 * failures > count(*) THEN 'error' WHEN 20 * failures > count(*) THEN 'warning' ELSE 'ok' END AS level,
    list_sort(list(latency_ms))[(95 * count(latency_ms) + 99) // 100] AS p95_latency_ms
FROM requests
WHERE url <> ''
GROUP BY endpoint_class, hour_ts
