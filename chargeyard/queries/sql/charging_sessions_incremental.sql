SELECT * FROM charging_sessions
