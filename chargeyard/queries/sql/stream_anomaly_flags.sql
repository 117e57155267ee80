-- with usable_events as events_within_2_hours
SELECT * FROM anomaly_flags
