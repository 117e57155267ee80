SELECT * FROM parsed_events WHERE _kafka_timestamp <= event_timestamp + INTERVAL 48 HOUR
