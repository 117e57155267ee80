SELECT
    CASE grouping(pricing_tier, station_id) WHEN 0 THEN 'station' WHEN 1 THEN 'tier' ELSE 'network' END
        AS scope,
    pricing_tier,
    station_id,
    count(*) AS sessions,
    count(price_per_kwh_usd) AS priced_sessions,
    coalesce(sum(energy_kwh) FILTER (price_per_kwh_usd IS NOT NULL), 0) AS priced_energy_kwh,
    coalesce(sum(estimated_revenue), 0) AS revenue,
    coalesce(sum(tariff_revenue) FILTER (price_per_kwh_usd IS NOT NULL), 0) AS energy_cost,
    coalesce(sum(tariff_revenue) FILTER (price_per_kwh_usd IS NULL), 0) AS unpriced_cost,
    revenue - energy_cost AS margin,
    100 * margin / nullif(revenue, 0) AS margin_pct,
    margin / nullif(priced_energy_kwh, 0) AS margin_per_kwh
FROM charging_sessions
NATURAL JOIN tou_tariff
GROUP BY ROLLUP (pricing_tier, station_id)
