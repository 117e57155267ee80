SELECT
    *,
    CASE
        WHEN fact_rows = 1 THEN 'complete'
        WHEN fact_rows > 1 THEN 'ambiguous'
        WHEN starts = 0 AND ends = 0 THEN 'no_start_no_end'
        WHEN starts = 0 THEN 'no_start'
        WHEN ends = 0 THEN 'no_end'
        ELSE 'bad_duration'
    END AS outcome
FROM (
    SELECT
        station_id,
        session_id,
        count(*) FILTER (event_type = 'SESSION_START') AS starts,
        count(*) FILTER (event_type = 'HEARTBEAT') AS heartbeats,
        count(*) FILTER (event_type = 'SESSION_END') AS ends,
        coalesce(max(pairs), 0) AS fact_rows
    FROM stg_sessions
    LEFT JOIN (SELECT station_id, session_id, count(*) AS pairs FROM charging_sessions GROUP BY ALL)
        USING (station_id, session_id)
    WHERE station_id IS NOT NULL AND session_id IS NOT NULL
    GROUP BY ALL
)
