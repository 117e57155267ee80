SELECT
    station_id,
    radius_km,
    count(km) AS neighbors,
    coalesce(sum(d.neighbor_capacity_kw), 0) AS neighbor_capacity_kw,
    coalesce(sum(d.neighbor_connectors), 0)::BIGINT AS neighbor_connectors
FROM (SELECT station_id, unnest([1, 3, 5, 10]) AS radius_km FROM located_stations)
LEFT JOIN station_distances d ON focal_station_id = station_id AND km <= radius_km
GROUP BY ALL
