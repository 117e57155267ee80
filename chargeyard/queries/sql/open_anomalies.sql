SELECT
    row_number() OVER (ORDER BY detected_at DESC, station_id, anomaly_type) AS list_position,
    station_id, detected_at, anomaly_type, severity, description
FROM anomaly_flags
WHERE NOT is_resolved
