SELECT
    CASE grouping(station_id) WHEN 0 THEN 'station' ELSE 'network' END AS scope,
    station_id,
    count(*) FILTER (hour_of_day BETWEEN 17 AND 21) AS peak_slots,
    avg(utilization_pct) FILTER (hour_of_day BETWEEN 17 AND 21) AS peak_utilization_pct,
    avg(utilization_pct) AS avg_utilization_pct
FROM station_utilization
WHERE utilization_pct IS NOT NULL
GROUP BY ROLLUP (station_id)
