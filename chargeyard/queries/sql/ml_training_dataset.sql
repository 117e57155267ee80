SELECT
    station_id,
    timestamp_15min,
    utilization_pct AS target_utilization_pct,
    lag(utilization_pct, 1) OVER past AS util_lag_15min,
    lag(utilization_pct, 4) OVER past AS util_lag_1h,
    lag(utilization_pct, 96) OVER past AS util_lag_1d,
    lag(utilization_pct, 672) OVER past AS util_lag_1w,
    avg(utilization_pct) OVER last_day AS rolling_24h_avg_util,
    avg(utilization_pct) OVER last_week AS rolling_7d_avg_util,
    stddev_samp(utilization_pct) OVER last_day AS rolling_24h_std_util,
    COLUMNS('^nearby_'), cluster_saturation_pct, nearest_neighbor_km, isolation_score,
    hour_of_day, day_of_week, is_weekend, temperature_c, precipitation_mm, wind_speed_kmh,
    max_capacity_kw, total_connectors, station_type, pricing_tier, price_per_kwh_usd
FROM fact_utilization
LEFT JOIN station_metadata USING (station_id)
WINDOW
    past AS (PARTITION BY station_id ORDER BY timestamp_15min),
    last_day AS (past ROWS BETWEEN 96 PRECEDING AND 1 PRECEDING),
    last_week AS (past ROWS BETWEEN 672 PRECEDING AND 1 PRECEDING)
QUALIFY util_lag_1h IS NOT NULL
