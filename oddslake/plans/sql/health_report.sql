WITH $facts, $health
SELECT * FROM health
