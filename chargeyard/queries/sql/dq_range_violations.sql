SELECT
    'negative_energy' AS rule, station_id, session_id,
    session_start AS period_start, session_end AS period_end, energy_kwh AS observed
FROM charging_sessions
WHERE energy_kwh < 0
UNION ALL
SELECT 'duration_out_of_range', station_id, session_id, session_start, session_end, duration_minutes
FROM start_end_pairs
WHERE duration_minutes NOT BETWEEN 1 AND 1440
UNION ALL
SELECT
    'utilization_out_of_range', station_id, NULL,
    timestamp_15min, timestamp_15min + INTERVAL 15 MINUTE, utilization_pct
FROM station_utilization
WHERE utilization_pct NOT BETWEEN 0 AND 100
