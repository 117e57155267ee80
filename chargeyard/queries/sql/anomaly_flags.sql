SELECT
    md5(concat_ws('|',
        concat_ws(':', strlen(station_id), station_id),
        concat_ws(':', strlen(timestamp_15min::VARCHAR), timestamp_15min::VARCHAR),
        concat_ws(':', strlen(anomaly_type), anomaly_type)
    )) AS anomaly_id,
    station_id,
    timestamp_15min AS detected_at,
    anomaly_type, severity, description,
    false AS is_resolved
FROM (
    SELECT *, lag(utilization_pct) OVER (PARTITION BY station_id ORDER BY timestamp_15min) AS before
    FROM fact_utilization
)
LEFT JOIN station_metadata USING (station_id)
JOIN (VALUES
    ('GHOST_SESSION', 'WARNING', 'Active sessions but zero power draw'),
    ('CAPACITY_BREACH', 'CRITICAL', 'Power exceeded rated capacity'),
    ('DEMAND_SPIKE', 'WARNING', 'Utilization jumped 40+ points in one interval'),
    ('CLUSTER_OVERLOAD', 'CRITICAL', 'Station and cluster both above 90%')
) kinds(anomaly_type, severity, description) ON CASE anomaly_type
    WHEN 'GHOST_SESSION' THEN active_sessions > 0 AND total_power_kw = 0
    WHEN 'CAPACITY_BREACH' THEN total_power_kw::DECIMAL(24, 6) > 1.1 * max_capacity_kw::DECIMAL(24, 6)
    WHEN 'DEMAND_SPIKE' THEN utilization_pct::DECIMAL(24, 1) - before::DECIMAL(24, 1) > 40
    ELSE utilization_pct > 90 AND cluster_saturation_pct > 0.8 AND nearby_station_count > 0
END
