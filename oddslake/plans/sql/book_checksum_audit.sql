WITH $books
SELECT id, market_id, event_ts, checksum AS stored_checksum,
    sha256('{"n": ' || no_text || ', "y": ' || yes_text || '}') AS expected_checksum
FROM books
WHERE stored_checksum <> expected_checksum
