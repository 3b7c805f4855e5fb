cycle AS (
    SELECT TIMESTAMPTZ '2025-12-24 18:00:00+00' AS as_of, TIMESTAMPTZ '2025-12-24 17:00:00+00' AS since
), recent AS (
    SELECT count(*) AS total, count(*) FILTER (status_code >= 400) AS failed,
        count(*) FILTER (status_code = 429) AS limited
    FROM (SELECT DISTINCT request_no, status_code FROM request_records, cycle WHERE ts BETWEEN since AND as_of)
), ages AS (
    SELECT ticker, epoch_us(as_of) - epoch_us(
        (SELECT max(ingest_ts) FROM orderbook_snapshots s WHERE s.market_id = m.id AND s.ingest_ts <= as_of)) AS age_us
    FROM markets m, cycle
    WHERE status IN ('active', 'initialized') AND as_of BETWEEN open_time AND close_time
), stale AS (
    FROM ages WHERE age_us IS NULL OR age_us > 1800000000
), lagging AS (
    FROM ages WHERE age_us > 300000000
), missing AS (
    SELECT unnest(['market_updates', 'orderbook_snapshots', 'trades']) AS table_name
    EXCEPT SELECT table_name FROM facts WHERE week_start = DATE '2025-12-29'
), health AS (
    SELECT 'api_failure_rate' AS name, '' AS ticker, 20 * failed <= total AS ok,
        if(10 * failed > total, 'error', 'warning') AS level, failed / nullif(total, 0) AS observed,
        if(total = 0, 'No API requests in window', printf('%d/%d requests failed (%.1f%%) in last 60m',
            failed, total, round_even(1000 * failed / nullif(total, 0), 0) / 10)) AS message
    FROM recent
    UNION ALL
    SELECT 'rate_limit_hits', '', limited = 0, if(limited > 50, 'error', 'warning'), limited,
        limited || ' rate-limit hits in last 60m'
    FROM recent
    UNION ALL
    SELECT 'stale_market', ticker, false, 'warning', age_us / 1e6, 'Market ' || ticker || ' stale: last snapshot '
        || coalesce(age_us // 1000000 || 's ago', 'never') || ' (threshold 1800s)'
    FROM stale
    UNION ALL
    SELECT 'stale_markets', '', true, 'warning', NULL, 'All active markets have fresh data'
    WHERE NOT EXISTS (FROM stale)
    UNION ALL
    SELECT 'ingestion_lag', ticker, false, if(age_us > 900000000, 'error', 'warning'), age_us / 1e6,
        'Market ' || ticker || ' ingest lag: ' || age_us // 1000000 || 's'
    FROM lagging
    UNION ALL
    SELECT 'ingestion_lag', '', true, 'warning', NULL, 'Ingest lag within bounds' WHERE NOT EXISTS (FROM lagging)
    UNION ALL
    SELECT 'missing_partitions', '', count(*) = 0, if(count(*) = 0, 'warning', 'error'), count(*),
        coalesce('Missing partitions for upcoming week: '
            || string_agg(table_name || '_2026_w01', ', ' ORDER BY table_name), 'Partitions ready for 2026-W01')
    FROM missing
    UNION ALL
    SELECT 'schema_drift', '', count(*) = 0, 'warning', count(*), count(*) || ' schema_drift events in last 60m'
    FROM quality_events, cycle
    WHERE event_type = 'schema_drift' AND ts BETWEEN since AND as_of
)
