runs AS (
    SELECT run_id, ts AS start_ts,
        (SELECT max(ts) FROM run_records stops WHERE stops.run_id = starts.run_id AND kind = 'stop') AS end_ts,
        env, version, host, pid
    FROM run_records starts
    WHERE kind = 'start'
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY ts, env, version, host, pid) = 1
)
