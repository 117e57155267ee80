SELECT
    a.station_id AS focal_station_id,
    b.station_id AS neighbor_station_id,
    b.max_capacity_kw AS neighbor_capacity_kw,
    b.total_connectors AS neighbor_connectors,
    12742 * asin(least(1, sqrt(
        sin(radians(b.latitude - a.latitude) / 2) ** 2
        + cos(radians(a.latitude)) * cos(radians(b.latitude))
            * sin(radians(b.longitude - a.longitude) / 2) ** 2
    ))) AS km
FROM located_stations a
JOIN located_stations b ON a.station_id <> b.station_id
