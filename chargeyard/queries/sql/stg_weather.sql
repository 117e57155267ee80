SELECT * EXCLUDE (place) FROM weather_versions WHERE place = 1
