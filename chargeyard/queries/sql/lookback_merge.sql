-- The newest candidate is always merged, so a load's bound follows from the candidates before it.
WITH events AS (
    SELECT * FROM event_versions JOIN nightly_loads ON cutoff IS NULL OR _kafka_timestamp < cutoff
    QUALIFY place = min(place) OVER (PARTITION BY load_no, event_id)
), weather AS (
    SELECT * FROM weather_versions JOIN nightly_loads ON cutoff IS NULL OR _kafka_timestamp < cutoff
    QUALIFY place = min(place) OVER (PARTITION BY load_no, weather_reading_id)
), prices AS (
    SELECT * FROM price_versions JOIN nightly_loads ON cutoff IS NULL OR _kafka_timestamp < cutoff
    QUALIFY place = min(place) OVER (PARTITION BY load_no, pricing_id)
), bounds AS (
    SELECT load_no + 1 AS load_no, max(event_timestamp) - INTERVAL 2 HOUR AS bound
    FROM events
    GROUP BY events.load_no
)
SELECT
    e.* EXCLUDE (_kafka_timestamp, _kafka_offset, _kafka_partition, place, load_no, cutoff),
    station_type, pricing_tier, max_capacity_kw, total_connectors,
    temperature_c, precipitation_mm, wind_speed_kmh, price_per_kwh_usd, is_peak_hour,
    e.load_no
FROM events e
LEFT JOIN bounds b ON b.load_no = e.load_no
LEFT JOIN station_metadata s ON s.station_id = e.station_id
LEFT JOIN weather w ON w.load_no = e.load_no AND region_id = grid_region
    AND reading_timestamp = time_bucket(INTERVAL 15 MINUTE, event_timestamp)
LEFT JOIN prices p ON p.load_no = e.load_no AND zone_id = utility_zone
    AND pricing_timestamp = time_bucket(INTERVAL 5 MINUTE, event_timestamp)
WHERE bound IS NULL OR event_timestamp > bound
QUALIFY e.load_no = max(e.load_no) OVER (PARTITION BY event_id)
