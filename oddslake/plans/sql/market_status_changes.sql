WITH compared AS (
    SELECT *, lag(id) OVER polled AS previous_id, lag(status) OVER polled AS previous_status,
        lag(result) OVER polled AS previous_result
    FROM market_updates
    WINDOW polled AS (PARTITION BY market_id ORDER BY event_ts, id)
)
SELECT id, market_id, row_number() OVER changed AS change_no, event_ts, lead(event_ts) OVER changed AS until_ts,
    status, result, previous_status, previous_result
FROM compared
WHERE previous_id IS NULL OR status IS DISTINCT FROM previous_status OR result IS DISTINCT FROM previous_result
WINDOW changed AS (PARTITION BY market_id ORDER BY event_ts, id)
