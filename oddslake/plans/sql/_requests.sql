requests AS (
    SELECT DISTINCT *, regexp_replace(split_part(url, '?', 1), '^https?://[^/]*', '') AS endpoint
    FROM request_records
)
