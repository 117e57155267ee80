SELECT *, DATE '2026-01-01' AS valid_from, DATE '9999-12-31' AS valid_to, true AS is_current
FROM station_metadata
