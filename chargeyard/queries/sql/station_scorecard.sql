SELECT
    station_id, day_of_week, hour_of_day,
    count(*) AS slot_rows,
    avg(utilization_pct) AS avg_utilization_pct
FROM station_utilization
SEMI JOIN station_metadata USING (station_id)
GROUP BY ALL
