SELECT
    p.*,
    CASE
        WHEN earlier.neighbor_rank IS NULL THEN 'added'
        WHEN earlier.neighbor_rank <> p.neighbor_rank THEN 'reranked'
        ELSE 'unchanged'
    END AS change
FROM station_pairs p
LEFT JOIN (
    SELECT
        focal_station_id,
        neighbor_station_id,
        row_number() OVER (PARTITION BY focal_station_id ORDER BY neighbor_rank) AS neighbor_rank
    FROM station_pairs
    JOIN station_metadata a ON a.station_id = focal_station_id
    JOIN station_metadata b ON b.station_id = neighbor_station_id
    WHERE coalesce(greatest(a.install_date, b.install_date) < DATE '2026-01-01', true)
) earlier USING (focal_station_id, neighbor_station_id)
