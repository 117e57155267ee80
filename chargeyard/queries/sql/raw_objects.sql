SELECT
    raw_table,
    record_content,
    CASE WHEN json_type(TRY_CAST(record_content AS JSON)) = 'OBJECT' THEN record_content END AS content,
    CASE WHEN json_type(TRY_CAST(record_metadata AS JSON)) = 'OBJECT' THEN record_metadata END AS meta
FROM (
    SELECT 'raw_charger_sessions' AS raw_table, record_content, record_metadata
    FROM raw_charger_sessions
    UNION ALL
    SELECT 'raw_weather_readings', record_content, record_metadata FROM raw_weather_readings
    UNION ALL
    SELECT 'raw_grid_pricing', record_content, record_metadata FROM raw_grid_pricing
)
