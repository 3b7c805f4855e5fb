WITH $books, numbered AS (
    SELECT *, row_number() OVER stored AS book_no, count(*) OVER (PARTITION BY market_id) AS book_count,
        yes_text || no_text IS DISTINCT FROM lag(yes_text || no_text) OVER stored AS changed
    FROM books
    WINDOW stored AS (PARTITION BY market_id ORDER BY ingest_ts, id)
)
SELECT id, market_id, event_ts, ingest_ts,
    coalesce(lead(book_no) OVER (PARTITION BY market_id ORDER BY book_no) - 1, book_count) - book_no AS repeats
FROM numbered
WHERE changed
