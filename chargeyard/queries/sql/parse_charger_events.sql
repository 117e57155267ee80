SELECT * EXCLUDE (record_content) FROM parsed_events
