SELECT
    e.* EXCLUDE (is_valid, record_content, _kafka_timestamp, _kafka_offset, _kafka_partition),
    station_type, pricing_tier, max_capacity_kw, total_connectors,
    temperature_c, precipitation_mm, wind_speed_kmh, price_per_kwh_usd, is_peak_hour,
    _kafka_offset
FROM usable_events e
LEFT JOIN station_metadata USING (station_id)
LEFT JOIN stg_weather ON region_id = grid_region
    AND reading_timestamp = time_bucket(INTERVAL 15 MINUTE, event_timestamp)
LEFT JOIN stg_grid_pricing ON zone_id = utility_zone
    AND pricing_timestamp = time_bucket(INTERVAL 5 MINUTE, event_timestamp)
