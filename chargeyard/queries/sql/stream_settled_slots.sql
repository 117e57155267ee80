-- with usable_events as events_within_2_hours
-- A slot settles after its own 15 minutes, the 2 hours allowed, and 10 minutes for disorder.
SELECT * FROM station_utilization
WHERE timestamp_15min + INTERVAL 145 MINUTE <= (
    SELECT max(_kafka_timestamp) FROM usable_events
    WHERE event_type IN ('SESSION_START', 'HEARTBEAT') AND station_id IS NOT NULL
)
