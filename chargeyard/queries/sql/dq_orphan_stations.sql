SELECT
    e.*,
    (SELECT count(*) FROM charging_sessions c WHERE c.station_id = e.station_id) AS sessions,
    (SELECT coalesce(sum(energy_kwh), 0) FROM charging_sessions c WHERE c.station_id = e.station_id)
        AS energy_kwh
FROM (
    SELECT
        station_id,
        count(*) AS events,
        min(event_timestamp) AS first_seen,
        max(event_timestamp) AS last_seen
    FROM stg_sessions
    ANTI JOIN station_metadata USING (station_id)
    WHERE station_id IS NOT NULL
    GROUP BY station_id
) e
