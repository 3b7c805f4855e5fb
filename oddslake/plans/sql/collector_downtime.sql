WITH $runs, pauses AS (
    SELECT run_id, host, lead(run_id) OVER later AS next_run_id, end_ts IS NOT NULL AS clean_stop,
        coalesce(end_ts, greatest(
            start_ts,
            (SELECT max(ts) FROM request_records r WHERE r.run_id = runs.run_id),
            (SELECT max(received_ts) FROM feed_frames f WHERE f.run_id = runs.run_id))) AS down_from,
        lead(start_ts) OVER later AS down_to
    FROM runs
    WHERE host IS NOT NULL
    WINDOW later AS (PARTITION BY host ORDER BY start_ts, run_id)
)
SELECT *, greatest(epoch_us(down_to) - epoch_us(down_from), 0) AS down_us FROM pauses WHERE next_run_id IS NOT NULL
