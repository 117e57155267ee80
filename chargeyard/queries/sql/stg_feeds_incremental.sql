SELECT
    'weather' AS feed, region_id AS source_id, reading_timestamp,
    temperature_c, precipitation_mm, wind_speed_kmh, cloud_cover_pct,
    NULL::DOUBLE AS price_per_kwh_usd, NULL::BOOLEAN AS is_peak_hour, _kafka_timestamp
FROM stg_weather
UNION ALL
SELECT
    'grid_pricing', zone_id, pricing_timestamp,
    NULL, NULL, NULL, NULL,
    price_per_kwh_usd, is_peak_hour, _kafka_timestamp
FROM stg_grid_pricing
