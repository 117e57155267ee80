SELECT * EXCLUDE (place) FROM event_versions WHERE place = 1
