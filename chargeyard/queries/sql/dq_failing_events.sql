SELECT * FROM (
    SELECT
        station_id, session_id, event_timestamp, event_type,
        unnest([
            CASE WHEN station_id IS NULL THEN 'station_id_not_null' END,
            CASE WHEN event_type IS NULL THEN 'event_type_not_null' END,
            CASE WHEN power_kw IS NULL THEN 'power_kw_not_null' END,
            CASE WHEN event_type NOT IN ('SESSION_START', 'HEARTBEAT', 'SESSION_END')
                THEN 'event_type_accepted_values' END
        ]) AS failed_test,
        _kafka_offset
    FROM stg_sessions
)
WHERE failed_test IS NOT NULL
