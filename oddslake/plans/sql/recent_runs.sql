WITH $runs
SELECT run_id, CAST(row_number() OVER (ORDER BY start_ts DESC, run_id DESC) AS INT) AS rank_no,
    start_ts, env, version, host
FROM runs
QUALIFY rank_no <= 3
