WITH $runs
SELECT *,
    (SELECT count(DISTINCT request_no) FROM request_records r WHERE r.run_id = runs.run_id) AS requests,
    (SELECT count(*) FROM feed_frames f WHERE f.run_id = runs.run_id) AS frames
FROM runs
