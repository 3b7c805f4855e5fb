WITH $books, marked AS (
    SELECT *, yes_bid + no_bid - 1 AS overlap, row_number() OVER timed AS book_no, lead(event_ts) OVER timed AS next_ts,
        count(*) FILTER ((yes_bid + no_bid >= 1) IS NOT TRUE) OVER timed AS sound_books_before
    FROM books
    WINDOW timed AS (PARTITION BY market_id ORDER BY event_ts, id)
)
SELECT arg_min(id, book_no) AS first_snapshot_id, market_id, min(event_ts) AS from_ts,
    arg_max_null(next_ts, book_no) AS to_ts, count(*) AS snapshots, CAST(max(overlap) AS DECIMAL(12, 4)) AS max_overlap
FROM marked
WHERE overlap >= 0
GROUP BY market_id, sound_books_before
