WITH $facts, $health
SELECT * FROM health WHERE name = 'api_failure_rate'
