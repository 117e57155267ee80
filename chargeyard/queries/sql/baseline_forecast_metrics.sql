SELECT
    baseline,
    count(target) AS test_rows,
    avg(abs(forecasts[n] - target)) AS mae,
    sqrt(avg((forecasts[n] - target) ** 2)) AS rmse,
    count(*) FILTER (target > 5) AS mape_rows,
    100 * avg(abs(forecasts[n] - target) / nullif(target, 0)) FILTER (target > 5) AS mape_pct
FROM (VALUES
    (1, 'util_lag_15min'), (2, 'util_lag_1h'), (3, 'util_lag_1d'), (4, 'util_lag_1w'),
    (5, 'rolling_24h_avg_util'), (6, 'rolling_7d_avg_util')
) baselines(n, baseline)
LEFT JOIN (
    SELECT
        target_utilization_pct AS target,
        [util_lag_15min, util_lag_1h, util_lag_1d, util_lag_1w, rolling_24h_avg_util,
            rolling_7d_avg_util] AS forecasts
    FROM ml_features_clean
    JOIN time_split USING (station_id, timestamp_15min)
    WHERE split = 'test'
) ON true
GROUP BY baseline
