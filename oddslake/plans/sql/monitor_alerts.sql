WITH $facts, $health
SELECT name, ticker, level, left('[' || upper(level) || '] ' || name, 256) AS title,
    left(message, 4096) AS description, if(level = 'error', 15548997, 16705372) AS colour
FROM health
WHERE NOT ok
