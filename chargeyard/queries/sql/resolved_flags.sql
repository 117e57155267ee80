-- Every flag with the latest acknowledgement that covers it.
SELECT
    flags.station_id, detected_at, flags.anomaly_type, severity,
    coalesce(action = 'resolve', false) AS is_resolved,
    ack_id,
    CASE WHEN action = 'resolve' THEN acknowledged_at END AS resolved_at
FROM anomaly_flags AS flags
LEFT JOIN anomaly_acknowledgements AS acks
    ON acks.station_id = flags.station_id
    AND action IN ('resolve', 'reopen')
    AND detected_at >= covers_from AND detected_at < covers_to
    AND coalesce(acks.anomaly_type, flags.anomaly_type) = flags.anomaly_type
QUALIFY row_number() OVER (PARTITION BY anomaly_id ORDER BY acknowledged_at DESC, ack_id DESC) = 1
