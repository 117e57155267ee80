SELECT
    f.station_id, prediction_timestamp, predicted_at, predicted_utilization_pct,
    utilization_pct AS actual
FROM fact_predictions_raw f
JOIN station_utilization u ON u.station_id = f.station_id AND timestamp_15min = prediction_timestamp
WHERE isfinite(predicted_utilization_pct) AND utilization_pct IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY f.station_id, prediction_timestamp
    ORDER BY predicted_at DESC NULLS LAST, predicted_utilization_pct DESC
) = 1
