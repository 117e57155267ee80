SELECT
    focal_station_id, neighbor_station_id, distance_km,
    count(response) FILTER (is_saturated) AS saturated_slots,
    count(response) FILTER (NOT is_saturated) AS normal_slots,
    avg(response) FILTER (is_saturated) AS avg_after_saturated,
    avg(response) FILTER (NOT is_saturated) AS avg_after_normal
FROM (
    SELECT
        p.*,
        own.utilization_pct >= 80 AS is_saturated,
        CASE WHEN n.station_id IS NULL THEN 0 ELSE n.utilization_pct END AS response
    FROM station_pairs p
    JOIN station_utilization own ON own.station_id = focal_station_id
    LEFT JOIN station_utilization n ON n.station_id = neighbor_station_id
        AND n.timestamp_15min = own.timestamp_15min + INTERVAL 15 MINUTE
)
GROUP BY ALL
HAVING bool_or(is_saturated)
