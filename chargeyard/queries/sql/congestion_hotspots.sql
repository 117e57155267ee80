WITH RECURSIVE cells AS MATERIALIZED (
    SELECT station_id, timestamp_15min, row_number() OVER (ORDER BY timestamp_15min, station_id) AS id
    FROM station_utilization
    WHERE utilization_pct >= 80
), touching AS MATERIALIZED (
    SELECT a.id, b.id AS other
    FROM cells a
    JOIN station_pairs ON focal_station_id = a.station_id
    JOIN cells b ON b.station_id = neighbor_station_id AND b.timestamp_15min = a.timestamp_15min
    UNION ALL
    SELECT a.id, b.id
    FROM cells a
    JOIN cells b ON b.station_id = a.station_id
        AND abs(date_diff('minute', a.timestamp_15min, b.timestamp_15min)) = 15
), reached(id, origin) AS (
    SELECT id, id FROM cells WHERE id NOT IN (SELECT id FROM touching WHERE other < id)
    UNION
    SELECT other, origin FROM reached JOIN touching USING (id)
)
SELECT
    min_by(station_id, id) AS origin_station_id,
    min(timestamp_15min) AS first_slot,
    max(timestamp_15min) AS last_slot,
    count(DISTINCT station_id) AS stations,
    count(*) AS cells
FROM (SELECT id, min(origin) AS origin FROM reached GROUP BY id)
JOIN cells USING (id)
GROUP BY origin
HAVING stations > 1
