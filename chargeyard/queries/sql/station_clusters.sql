WITH RECURSIVE reached(station_id, other) AS (
    SELECT station_id, station_id FROM station_metadata
    UNION
    SELECT neighbor_station_id, other FROM reached JOIN station_pairs ON focal_station_id = station_id
)
SELECT
    station_id,
    cluster_id,
    count(*) OVER (PARTITION BY cluster_id) AS cluster_stations,
    coalesce(sum(max_capacity_kw) OVER (PARTITION BY cluster_id), 0) AS cluster_capacity_kw
FROM (SELECT station_id, min(other) AS cluster_id FROM reached GROUP BY station_id)
JOIN station_metadata USING (station_id)
