WITH every_slot AS (
    SELECT
        s.station_id,
        date_time_15min,
        u.station_id IS NOT NULL AS is_busy,
        coalesce(utilization_pct, 0) AS utilization_pct,
        count(u.station_id) OVER (PARTITION BY s.station_id ORDER BY n) AS run
    FROM station_metadata s
    JOIN calendar_slots ON true
    LEFT JOIN station_utilization u
        ON u.station_id = s.station_id AND u.timestamp_15min = date_time_15min
), longest AS (
    SELECT station_id, count(*) AS slots, min(date_time_15min) AS began
    FROM every_slot
    WHERE NOT is_busy
    GROUP BY station_id, run
    QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY slots DESC, began) = 1
)
SELECT
    station_id,
    count(*) FILTER (is_busy) AS busy_slots,
    count(*) FILTER (NOT is_busy) AS idle_slots,
    coalesce(max(slots), 0) AS longest_idle_slots,
    max(began) AS longest_idle_start,
    avg(utilization_pct) AS avg_utilization_all_slots
FROM every_slot
LEFT JOIN longest USING (station_id)
GROUP BY station_id
