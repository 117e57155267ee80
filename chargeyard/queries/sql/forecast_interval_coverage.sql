SELECT
    model_version,
    count(*) AS compared_rows,
    avg(abs(predicted_utilization_pct - utilization_pct)) AS mae,
    count(*) FILTER (has_interval) AS interval_rows,
    avg(100 * (utilization_pct BETWEEN prediction_lower_80 AND prediction_upper_80)::INTEGER)
        FILTER (has_interval) AS coverage_pct,
    avg(prediction_upper_80 - prediction_lower_80) FILTER (has_interval) AS avg_interval_width
FROM (
    SELECT DISTINCT
        *,
        isfinite(prediction_lower_80) AND isfinite(prediction_upper_80)
            AND prediction_lower_80 <= prediction_upper_80 AS has_interval
    FROM fact_predictions_raw
) f
JOIN station_utilization u ON u.station_id = f.station_id AND timestamp_15min = prediction_timestamp
WHERE isfinite(predicted_utilization_pct) AND utilization_pct IS NOT NULL
GROUP BY model_version
