SELECT
    raw_table,
    count(*) FILTER (loaded > TIMESTAMP '2026-07-30 20:00:00') AS recent_rows,
    max(loaded) AS latest_create_time,
    recent_rows > 0 AS is_fresh
FROM (VALUES ('raw_charger_sessions'), ('raw_weather_readings'), ('raw_grid_pricing')) t(raw_table)
LEFT JOIN (SELECT raw_table, {time meta.CreateTime} AS loaded FROM raw_objects) USING (raw_table)
GROUP BY raw_table
