SELECT * FROM station_utilization
