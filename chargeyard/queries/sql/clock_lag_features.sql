SELECT
    station_id,
    timestamp_15min,
    utilization_pct,
    max(earlier) FILTER (back = 1) AS clock_lag_15min,
    max(earlier) FILTER (back = 4) AS clock_lag_1h,
    max(earlier) FILTER (back = 96) AS clock_lag_1d,
    max(earlier) FILTER (back = 672) AS clock_lag_1w,
    avg(earlier) FILTER (back <= 96) AS clock_24h_avg
FROM (
    SELECT
        u.*,
        CASE
            WHEN e.station_id IS NOT NULL THEN e.utilization_pct
            WHEN u.timestamp_15min - to_minutes(15 * back) >= first_slot THEN 0
        END AS earlier
    FROM (
        SELECT
            station_id, timestamp_15min, utilization_pct,
            min(timestamp_15min) OVER (PARTITION BY station_id) AS first_slot,
            unnest(range(1, 97) || [672]) AS back
        FROM station_utilization
    ) u
    LEFT JOIN station_utilization e ON e.station_id = u.station_id
        AND e.timestamp_15min = u.timestamp_15min - to_minutes(15 * back)
)
GROUP BY ALL
