SELECT
    * EXCLUDE (km),
    round(km, 3) AS distance_km,
    (row_number() OVER (PARTITION BY focal_station_id ORDER BY km, neighbor_station_id))::INTEGER
        AS neighbor_rank
FROM station_distances
WHERE km <= 3
