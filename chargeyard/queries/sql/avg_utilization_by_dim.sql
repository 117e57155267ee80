SELECT dimension, member, count(*) AS slot_rows, avg(utilization_pct) AS avg_utilization_pct
FROM (
    SELECT
        utilization_pct,
        unnest(['station_type', 'pricing_tier', 'city', 'utility_zone', 'time_period', 'network'])
            AS dimension,
        unnest([
            station_type, pricing_tier, city, utility_zone,
            CASE
                WHEN hour_of_day < 6 OR hour_of_day = 23 THEN 'overnight'
                WHEN hour_of_day < 10 THEN 'morning_commute'
                WHEN hour_of_day < 16 THEN 'midday'
                WHEN hour_of_day < 20 THEN 'evening_peak'
                ELSE 'evening'
            END,
            'all'
        ]) AS member
    FROM station_utilization
    LEFT JOIN station_metadata USING (station_id)
)
GROUP BY ALL
