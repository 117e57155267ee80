WITH keys AS (
    SELECT 'stg_sessions' AS model, 'event_id' AS name, list(event_id) AS ids FROM stg_sessions
    UNION ALL SELECT 'stg_weather', 'weather_reading_id', list(weather_reading_id) FROM stg_weather
    UNION ALL SELECT 'stg_grid_pricing', 'pricing_id', list(pricing_id) FROM stg_grid_pricing
    UNION ALL SELECT 'dim_station', 'station_id', list(station_id) FROM dim_station
    UNION ALL SELECT 'dim_date_time', 'date_time_15min', list(date_time_15min::VARCHAR)
        FROM calendar_slots
    UNION ALL SELECT 'dim_geography', 'geo_key', list(geo_key) FROM dim_geography
    UNION ALL SELECT 'anomaly_flags', 'anomaly_id', list(anomaly_id) FROM anomaly_flags
), missing AS (
    SELECT 'stg_sessions' AS model, count(*) - count(COLUMNS('^(station_id|event_type|power_kw)$'))
        FROM stg_sessions
    UNION ALL BY NAME
    SELECT 'stg_weather' AS model, count(*) - count(COLUMNS('^(region_id|temperature_c)$'))
        FROM stg_weather
    UNION ALL BY NAME
    SELECT 'stg_grid_pricing' AS model, count(*) - count(COLUMNS('^(zone_id|price_per_kwh_usd)$'))
        FROM stg_grid_pricing
    UNION ALL BY NAME
    SELECT 'dim_station' AS model, count(*) - count(COLUMNS('^(latitude|longitude)$'))
        FROM dim_station
    UNION ALL BY NAME
    SELECT 'charging_sessions' AS model, count(*) - count(COLUMNS('^(session_id|station_id)$'))
        FROM charging_sessions
    UNION ALL BY NAME
    SELECT 'fact_utilization' AS model, count(*) - count(COLUMNS('^(station_id|utilization_pct)$'))
        FROM fact_utilization
), results(model, column_name, test, violations) AS (
    SELECT model, name, 'unique', list_count(ids) - list_unique(ids) FROM keys
    UNION ALL SELECT model, name, 'not_null', len(ids) - list_count(ids) FROM keys
    UNION ALL SELECT model, name, 'not_null', value
        FROM (UNPIVOT missing ON COLUMNS(* EXCLUDE (model)))
    UNION ALL SELECT 'stg_sessions', 'event_type', 'accepted_values', count(*) FROM stg_sessions
        WHERE event_type NOT IN ('SESSION_START', 'HEARTBEAT', 'SESSION_END')
    UNION ALL SELECT 'anomaly_flags', 'anomaly_type', 'accepted_values', count(*) FROM anomaly_flags
        WHERE anomaly_type
            NOT IN ('GHOST_SESSION', 'CAPACITY_BREACH', 'DEMAND_SPIKE', 'CLUSTER_OVERLOAD')
    UNION ALL SELECT 'charging_sessions', 'station_id', 'relationships', count(*)
        FROM charging_sessions ANTI JOIN dim_station USING (station_id)
    UNION ALL SELECT 'charging_sessions', 'energy_kwh', 'range', count(*) FROM charging_sessions
        WHERE energy_kwh < 0
    UNION ALL SELECT 'charging_sessions', 'duration_minutes', 'range', count(*)
        FROM charging_sessions WHERE duration_minutes NOT BETWEEN 1 AND 1440
    UNION ALL SELECT 'fact_utilization', 'utilization_pct', 'range', count(*) FROM fact_utilization
        WHERE utilization_pct NOT BETWEEN 0 AND 100
    UNION ALL SELECT 'station_pairs', 'distance_km', 'symmetry', count(*)
        FROM station_pairs there
        JOIN station_pairs back
            ON (there.focal_station_id, there.neighbor_station_id)
                = (back.neighbor_station_id, back.focal_station_id)
        WHERE abs(there.distance_km - back.distance_km) > 0.01
)
SELECT * REPLACE (coalesce(violations, 0)::BIGINT AS violations), coalesce(violations, 0) = 0 AS passed
FROM results
