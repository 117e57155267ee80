WITH moments AS (
    SELECT station_id, moment, lead(moment) OVER (PARTITION BY station_id ORDER BY moment) AS next
    FROM (
        SELECT DISTINCT station_id, unnest([session_start, session_end]) AS moment
        FROM charging_sessions
    )
), spans AS (
    SELECT m.station_id, moment, epoch_us(next) - epoch_us(moment) AS micros, count(*) AS running
    FROM moments m
    JOIN charging_sessions c
        ON c.station_id = m.station_id AND session_start <= moment AND moment < session_end
    GROUP BY ALL
)
SELECT
    station_id,
    max(running) AS peak_sessions,
    first(moment ORDER BY running DESC, moment) AS peak_at,
    total_connectors,
    sum(micros * (running >= total_connectors)::INTEGER) / 1e6 AS full_seconds
FROM spans
LEFT JOIN station_metadata USING (station_id)
GROUP BY station_id, total_connectors
