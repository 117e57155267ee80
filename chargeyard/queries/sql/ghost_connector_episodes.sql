SELECT
    station_id,
    session_id,
    min(event_timestamp) AS episode_start,
    max(event_timestamp) AS episode_end,
    first(charger_id ORDER BY event_timestamp, event_type DESC) AS charger_id,
    count(*) AS readings,
    (epoch_us(episode_end) - epoch_us(episode_start)) / 6e7 AS wasted_minutes
FROM (
    SELECT
        *,
        count(*) FILTER (power_kw <> 0) OVER (
            PARTITION BY station_id, session_id ORDER BY event_timestamp, event_type DESC
        ) AS run
    FROM stg_sessions
    WHERE event_type IN ('SESSION_START', 'HEARTBEAT') AND station_id IS NOT NULL
        AND session_id IS NOT NULL AND event_timestamp IS NOT NULL AND power_kw IS NOT NULL
)
WHERE power_kw = 0
GROUP BY station_id, session_id, run
HAVING wasted_minutes >= 60
