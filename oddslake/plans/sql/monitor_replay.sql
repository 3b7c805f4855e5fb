WITH $ticks, checks AS (
    SELECT tick_ts, 'api_failure_rate' AS name, failure_level AS level, failures / requests AS observed FROM ticks
    UNION ALL SELECT tick_ts, 'rate_limit_hits', rate_limit_level, rate_limited FROM ticks
), failing AS (
    SELECT *, epoch(tick_ts) / 30 - row_number() OVER (PARTITION BY name, level ORDER BY tick_ts) AS episode
    FROM checks
    WHERE level <> 'ok'
)
SELECT name, min(tick_ts) AS first_tick, max(tick_ts) AS last_tick, level, count(*) AS alerts, max(observed) AS peak
FROM failing
GROUP BY name, level, episode
