SELECT
    *,
    CASE WHEN utilization_pct > 80 THEN 'red' WHEN utilization_pct > 60 THEN 'yellow' ELSE 'green' END
        AS band
FROM fact_utilization
JOIN station_metadata USING (station_id)
QUALIFY timestamp_15min = max(timestamp_15min) OVER (PARTITION BY station_id)
