SELECT
    own.station_id,
    own.timestamp_15min,
    own.utilization_pct AS own_utilization_pct,
    own.total_power_kw AS own_power_kw,
    coalesce(avg(n.utilization_pct), 0) AS nearby_avg_utilization,
    coalesce(sum(n.utilization_pct / (distance_km + 0.1)) / sum(1 / (distance_km + 0.1)), 0)
        AS nearby_weighted_avg_utilization,
    count(*) AS nearby_station_count,
    coalesce(sum(n.available_connectors * neighbor_capacity_kw * (1 - n.utilization_pct / 100)), 0)
        AS nearby_available_capacity_kw,
    coalesce(max(n.utilization_pct), 0) AS nearby_max_utilization,
    count(*) FILTER (n.utilization_pct >= 80) / count(*) AS cluster_saturation_pct,
    min(distance_km) AS nearest_neighbor_km,
    1 / (1 + count(*) / nullif(min(distance_km), 0)) AS isolation_score
FROM station_utilization own
JOIN station_pairs ON focal_station_id = own.station_id
JOIN station_utilization n
    ON n.station_id = neighbor_station_id AND n.timestamp_15min = own.timestamp_15min
GROUP BY ALL
