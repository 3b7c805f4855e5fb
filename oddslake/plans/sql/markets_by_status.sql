SELECT status, count(*) AS market_count FROM markets GROUP BY status
