SELECT
    md5(concat_ws('|',
        concat_ws(':', strlen(station_id), station_id),
        concat_ws(':', strlen(session_id), session_id),
        concat_ws(':', strlen(event_timestamp::VARCHAR), event_timestamp::VARCHAR),
        concat_ws(':', strlen(event_type), event_type)
    )) AS event_id,
    * EXCLUDE (is_valid, record_content),
    row_number() OVER (
        PARTITION BY station_id, session_id, event_timestamp, event_type
        ORDER BY _kafka_offset DESC NULLS LAST, _kafka_timestamp DESC NULLS LAST,
            _kafka_partition DESC NULLS LAST, record_content DESC
    ) AS place
FROM usable_events
