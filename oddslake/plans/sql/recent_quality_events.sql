SELECT id, CAST(row_number() OVER (ORDER BY ts DESC, id DESC) AS INT) AS rank_no, ts, event_type, severity, message
FROM quality_events
QUALIFY rank_no <= 20
