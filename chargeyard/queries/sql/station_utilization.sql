-- Power is summed in whole milliwatts, so that every rounding is an integer division.
SELECT
    station_id,
    timestamp_15min,
    active_sessions,
    sign(total) * ((abs(total) + 5000 * readings) // (10000 * readings)) / 100 AS avg_power_kw,
    sign(peak) * ((abs(peak) + 5000) // 10000) / 100 AS peak_power_kw,
    sign(total) * ((abs(total) + 5000) // 10000) / 100 AS total_power_kw,
    CASE WHEN total_connectors IS NOT NULL THEN greatest(total_connectors - active_sessions, 0) END
        AS available_connectors,
    CASE WHEN total IS NOT NULL AND rated <> 0 THEN least(
        sign(total) * sign(rated) * ((2000 * abs(total) + abs(rated)) // (2 * abs(rated))) / 10, 100
    ) END AS utilization_pct,
    hour(timestamp_15min)::INTEGER AS hour_of_day,
    dayofweek(timestamp_15min)::INTEGER AS day_of_week,
    dayofweek(timestamp_15min) IN (0, 6) AS is_weekend
FROM (
    SELECT
        station_id,
        time_bucket(INTERVAL 15 MINUTE, event_timestamp) AS timestamp_15min,
        count(DISTINCT session_id) AS active_sessions,
        nullif(count(power_kw), 0) AS readings,
        max(round(power_kw * 1e6)::HUGEINT) AS peak,
        sum(round(power_kw * 1e6)::HUGEINT) AS total
    FROM stg_sessions
    WHERE event_type IN ('SESSION_START', 'HEARTBEAT')
        AND station_id IS NOT NULL AND event_timestamp IS NOT NULL
    GROUP BY ALL
)
LEFT JOIN (
    SELECT station_id, total_connectors, round(max_capacity_kw * 1e6)::HUGEINT AS rated
    FROM station_metadata
) USING (station_id)
