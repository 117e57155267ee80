SELECT 'stg_sessions' AS model, 'staging' AS layer, count(*) AS row_count FROM stg_sessions
UNION ALL SELECT 'stg_weather', 'staging', count(*) FROM stg_weather
UNION ALL SELECT 'stg_grid_pricing', 'staging', count(*) FROM stg_grid_pricing
UNION ALL SELECT 'sessions_enriched', 'intermediate', count(*) FROM sessions_enriched
UNION ALL SELECT 'station_utilization', 'intermediate', count(*) FROM station_utilization
UNION ALL SELECT 'station_pairs', 'intermediate', count(*) FROM station_pairs
UNION ALL SELECT 'spatial_demand', 'intermediate', count(*) FROM spatial_demand
UNION ALL SELECT 'dim_station', 'marts', count(*) FROM dim_station
UNION ALL SELECT 'dim_geography', 'marts', count(*) FROM dim_geography
UNION ALL SELECT 'dim_date_time', 'marts', count(*) FROM calendar_slots
UNION ALL SELECT 'charging_sessions', 'marts', count(*) FROM charging_sessions
UNION ALL SELECT 'fact_utilization', 'marts', count(*) FROM fact_utilization
UNION ALL SELECT 'anomaly_flags', 'marts', count(*) FROM anomaly_flags
UNION ALL SELECT 'ml_training_dataset', 'ml_features', count(*) FROM ml_training_dataset
