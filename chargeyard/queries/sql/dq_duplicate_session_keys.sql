SELECT
    session_id,
    count(*) AS fact_rows,
    count(DISTINCT station_id) AS stations,
    count(DISTINCT (station_id, session_start)) AS starts,
    count(DISTINCT (station_id, session_end)) AS ends,
    sum(energy_kwh) AS energy_kwh
FROM charging_sessions
GROUP BY session_id
HAVING count(*) > 1
