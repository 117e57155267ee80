SELECT
    CASE grouping(station_id) WHEN 0 THEN 'station' ELSE 'network' END AS scope,
    station_id,
    coalesce(sum(estimated_revenue), 0) AS revenue,
    count(DISTINCT charger_id) AS chargers,
    30::BIGINT AS calendar_days,
    revenue / nullif(chargers * calendar_days, 0) AS revenue_per_charger_day
FROM charging_sessions
GROUP BY ROLLUP (station_id)
