SELECT
    station_id,
    timestamp_15min,
    coalesce(COLUMNS(
        * EXCLUDE (station_id, timestamp_15min, station_type, pricing_tier, price_per_kwh_usd)
    )::DOUBLE, 0),
    station_type,
    pricing_tier,
    coalesce(price_per_kwh_usd, 0) AS price_per_kwh_usd
FROM ml_training_dataset
WHERE target_utilization_pct IS NOT NULL
