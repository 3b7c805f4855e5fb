SELECT ticker, status, close_time FROM markets WHERE status = 'active' ORDER BY ticker LIMIT 10
