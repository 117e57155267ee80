WITH weather AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, reading_timestamp) AS covered
    FROM stg_weather
    QUALIFY row_number() OVER (
        PARTITION BY region_id, covered
        ORDER BY _kafka_timestamp DESC NULLS LAST, reading_timestamp DESC
    ) = 1
), prices AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, pricing_timestamp) AS covered
    FROM stg_grid_pricing
    QUALIFY row_number() OVER (
        PARTITION BY zone_id, covered
        ORDER BY _kafka_timestamp DESC NULLS LAST, pricing_timestamp DESC
    ) = 1
)
SELECT
    station_id, session_id, event_timestamp, event_type,
    reading_timestamp, temperature_c, precipitation_mm, wind_speed_kmh,
    pricing_timestamp, price_per_kwh_usd, is_peak_hour
FROM stg_sessions
LEFT JOIN station_metadata USING (station_id)
LEFT JOIN weather w
    ON region_id = grid_region AND w.covered = time_bucket(INTERVAL 15 MINUTE, event_timestamp)
LEFT JOIN prices p
    ON zone_id = utility_zone AND p.covered = time_bucket(INTERVAL 5 MINUTE, event_timestamp)
