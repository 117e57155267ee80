SELECT
    u.*,
    coalesce(COLUMNS('^(nearby_.*|cluster_saturation_pct)$'), 0) AS '\1',
    coalesce(nearest_neighbor_km, 999.9) AS nearest_neighbor_km,
    coalesce(isolation_score, 1) AS isolation_score,
    temperature_c, precipitation_mm, wind_speed_kmh, price_per_kwh_usd, is_peak_hour
FROM station_utilization u
LEFT JOIN spatial_demand USING (station_id, timestamp_15min)
LEFT JOIN station_metadata USING (station_id)
LEFT JOIN stg_weather ON region_id = grid_region AND reading_timestamp = timestamp_15min
LEFT JOIN stg_grid_pricing ON zone_id = utility_zone AND pricing_timestamp = timestamp_15min
