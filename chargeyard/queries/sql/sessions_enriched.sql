SELECT
    e.* EXCLUDE (_kafka_timestamp, _kafka_offset, _kafka_partition),
    s.station_type, s.pricing_tier, s.max_capacity_kw, s.total_connectors,
    w.temperature_c, w.precipitation_mm, w.wind_speed_kmh,
    p.price_per_kwh_usd, p.is_peak_hour
FROM stg_sessions e
LEFT JOIN station_metadata s ON s.station_id = e.station_id
LEFT JOIN stg_weather w ON w.region_id = s.grid_region
    AND w.reading_timestamp = time_bucket(INTERVAL 15 MINUTE, e.event_timestamp)
LEFT JOIN stg_grid_pricing p ON p.zone_id = s.utility_zone
    AND p.pricing_timestamp = time_bucket(INTERVAL 5 MINUTE, e.event_timestamp)
