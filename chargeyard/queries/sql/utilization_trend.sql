SELECT
    timestamp_15min::DATE AS calendar_date,
    count(*) AS slot_rows,
    count(DISTINCT station_id) AS active_stations,
    avg(utilization_pct) AS avg_utilization_pct
FROM station_utilization
GROUP BY ALL
