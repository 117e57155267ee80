SELECT * FROM sessions_enriched
