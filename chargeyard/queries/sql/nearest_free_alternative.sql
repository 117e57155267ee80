SELECT
    station_id, timestamp_15min, utilization_pct,
    count(*) FILTER (is_free) AS free_neighbors,
    min_by(neighbor_station_id, neighbor_rank) FILTER (is_free) AS alternative_station_id,
    min_by(distance_km, neighbor_rank) FILTER (is_free) AS distance_km
FROM (
    SELECT
        own.*,
        p.*,
        CASE WHEN n.station_id IS NULL
            THEN neighbor_connectors > 0 AND neighbor_capacity_kw > 0
            ELSE n.utilization_pct < 80 AND n.available_connectors > 0
        END AS is_free
    FROM station_utilization own
    LEFT JOIN station_pairs p ON focal_station_id = own.station_id
    LEFT JOIN station_utilization n
        ON n.station_id = neighbor_station_id AND n.timestamp_15min = own.timestamp_15min
    WHERE own.utilization_pct >= 80
)
GROUP BY station_id, timestamp_15min, utilization_pct
