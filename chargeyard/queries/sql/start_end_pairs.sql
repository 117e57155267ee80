SELECT
    session_id,
    station_id,
    s.charger_id,
    s.connector_type,
    s.event_timestamp AS session_start,
    e.event_timestamp AS session_end,
    s.user_id_hash,
    date_diff('minute', s.event_timestamp, e.event_timestamp) AS duration_minutes,
    coalesce(e.energy_kwh_cumulative, 0) AS energy_kwh,
    s.soc_pct AS start_soc_pct,
    e.soc_pct AS end_soc_pct,
    pricing_tier, station_type, temperature_c, precipitation_mm, price_per_kwh_usd, is_peak_hour
FROM sessions_enriched s
JOIN stg_sessions e USING (station_id, session_id)
WHERE s.event_type = 'SESSION_START' AND e.event_type = 'SESSION_END'
