-- with usable_events as events_within_2_hours
SELECT
    station_id, timestamp_15min, utilization_pct, active_sessions, total_power_kw,
    available_connectors, band
FROM latest_slots
