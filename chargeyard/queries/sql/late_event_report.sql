SELECT
    station_id,
    _kafka_timestamp::DATE AS ingest_date,
    count(*) AS raw_rows,
    count(*) FILTER (_kafka_timestamp > event_timestamp + INTERVAL 2 HOUR) AS late_2h,
    count(*) FILTER (_kafka_timestamp > event_timestamp + INTERVAL 48 HOUR) AS late_48h,
    max(epoch_us(_kafka_timestamp) - epoch_us(event_timestamp)) / 1e6 AS max_delay_seconds
FROM parsed_events
WHERE event_timestamp IS NOT NULL AND _kafka_timestamp IS NOT NULL
GROUP BY ALL
