SELECT
    station_id,
    timestamp_15min,
    (row_number() OVER (PARTITION BY station_id ORDER BY timestamp_15min))::INTEGER AS point_no,
    utilization_pct, nearby_weighted_avg_utilization, cluster_saturation_pct
FROM fact_utilization
SEMI JOIN station_metadata USING (station_id)
