SELECT * FROM stg_sessions
