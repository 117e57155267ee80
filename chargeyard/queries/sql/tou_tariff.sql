SELECT
    session_id, station_id, session_start, session_end, energy_kwh, estimated_revenue,
    CASE
        WHEN hour(session_start) BETWEEN 16 AND 20 THEN 'on_peak'
        WHEN hour(session_start) BETWEEN 6 AND 21 THEN 'mid_peak'
        ELSE 'off_peak'
    END AS tariff_period,
    (
        CASE tariff_period WHEN 'on_peak' THEN 0.18 WHEN 'off_peak' THEN 0.06 ELSE 0.10 END
        + CASE utility_zone WHEN 'ZONE_BIRCH' THEN 0.01 WHEN 'ZONE_CEDAR' THEN -0.005 ELSE 0 END
    )::DOUBLE AS tariff_price,
    tariff_period = 'on_peak' AS tariff_is_peak,
    energy_kwh * tariff_price AS tariff_revenue
FROM charging_sessions
LEFT JOIN station_metadata USING (station_id)
