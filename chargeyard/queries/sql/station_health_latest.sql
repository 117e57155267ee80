SELECT
    station_id, timestamp_15min, utilization_pct, active_sessions, total_power_kw,
    nearby_avg_utilization, cluster_saturation_pct, isolation_score,
    latitude, longitude, station_name, station_type, band
FROM latest_slots
