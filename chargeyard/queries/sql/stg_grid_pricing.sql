SELECT * EXCLUDE (place) FROM price_versions WHERE place = 1
