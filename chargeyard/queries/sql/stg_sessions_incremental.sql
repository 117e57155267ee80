SELECT
    *,
    (SELECT min(load_no) FROM nightly_loads WHERE cutoff IS NULL OR _kafka_timestamp < cutoff)
        AS load_no
FROM stg_sessions
