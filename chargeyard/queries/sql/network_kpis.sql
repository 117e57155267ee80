SELECT
    count(*) AS total_stations,
    avg(utilization_pct) AS avg_utilization_pct,
    count(*) FILTER (utilization_pct > 80) AS stations_over_80,
    (SELECT count(*) FROM anomaly_flags WHERE NOT is_resolved) AS active_anomalies
FROM latest_slots
