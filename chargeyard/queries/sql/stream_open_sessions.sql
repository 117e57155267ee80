SELECT
    station_id,
    session_id,
    min(event_timestamp) AS first_seen,
    max(event_timestamp) AS last_seen,
    bool_or(event_type = 'SESSION_START') AS has_start,
    max(event_timestamp) < TIMESTAMP '2026-07-31' - INTERVAL 2 HOUR AS is_silent
FROM events_within_48_hours
WHERE event_type IN ('SESSION_START', 'HEARTBEAT', 'SESSION_END')
    AND station_id IS NOT NULL AND session_id IS NOT NULL
GROUP BY ALL
HAVING NOT bool_or(event_type = 'SESSION_END')
