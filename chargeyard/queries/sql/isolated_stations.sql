SELECT
    station_id,
    first(neighbor_station_id ORDER BY km, neighbor_station_id) AS nearest_station_id,
    round(min(km), 3) AS nearest_km
FROM located_stations
LEFT JOIN station_distances ON focal_station_id = station_id
GROUP BY station_id
HAVING coalesce(min(km) > 3, true)
