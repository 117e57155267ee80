-- with usable_events as events_within_48_hours
SELECT * FROM charging_sessions
