SELECT station_id, station_name FROM station_metadata ORDER BY station_id
