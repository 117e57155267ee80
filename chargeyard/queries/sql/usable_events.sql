SELECT * FROM parsed_events WHERE is_valid
