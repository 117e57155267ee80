SELECT
    CASE grouping(pricing_tier, station_id) WHEN 0 THEN 'station' WHEN 1 THEN 'tier' ELSE 'network' END
        AS scope,
    pricing_tier,
    station_id,
    count(*) AS sessions,
    count(*) FILTER (price_per_kwh_usd IS NULL) AS unpriced_sessions,
    coalesce(sum(energy_kwh), 0) AS energy_kwh,
    coalesce(sum(estimated_revenue), 0) AS revenue
FROM charging_sessions
GROUP BY ROLLUP (pricing_tier, station_id)
