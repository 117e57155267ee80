SELECT *, coalesce(energy_kwh * price_per_kwh_usd, 0) AS estimated_revenue
FROM start_end_pairs
WHERE duration_minutes BETWEEN 1 AND 1439
