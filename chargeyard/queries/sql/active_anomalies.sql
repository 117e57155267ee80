SELECT
    anomaly_type, station_type, severity,
    count(*) AS active_anomalies,
    count(DISTINCT station_id) AS stations,
    max(detected_at) AS latest_detected_at
FROM anomaly_flags
LEFT JOIN station_metadata USING (station_id)
WHERE NOT is_resolved
GROUP BY ALL
