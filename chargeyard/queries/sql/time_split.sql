SELECT
    station_id,
    timestamp_15min,
    CASE WHEN row_number() OVER (ORDER BY timestamp_15min, station_id) <= 4 * count(*) OVER () // 5
        THEN 'train' ELSE 'test' END AS split
FROM ml_features_clean
