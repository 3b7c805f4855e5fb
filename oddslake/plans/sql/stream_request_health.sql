WITH $ticks
SELECT * FROM ticks
