SELECT
    station_id,
    count(*) AS compared_slots,
    avg(predicted_utilization_pct) AS avg_predicted,
    avg(actual) AS avg_actual,
    avg(miss) AS mae,
    sqrt(avg(miss ** 2)) AS rmse,
    100 * avg(miss / nullif(actual, 0)) FILTER (actual > 5) AS mape_pct
FROM (SELECT *, abs(predicted_utilization_pct - actual) AS miss FROM forecast_vs_actual)
GROUP BY station_id
