SELECT
    md5(concat_ws('|',
        concat_ws(':', strlen(region_id), region_id),
        concat_ws(':', strlen(reading_timestamp::VARCHAR), reading_timestamp::VARCHAR)
    )) AS weather_reading_id,
    * EXCLUDE (record_content),
    row_number() OVER (
        PARTITION BY region_id, reading_timestamp
        ORDER BY _kafka_timestamp DESC NULLS LAST, record_content DESC
    ) AS place
FROM (
    SELECT
        {text content.region_id} AS region_id,
        {time content.timestamp} AS reading_timestamp,
        {double content.temperature_c} AS temperature_c,
        coalesce({double content.precipitation_mm}, 0) AS precipitation_mm,
        coalesce({double content.wind_speed_kmh}, 0) AS wind_speed_kmh,
        coalesce({int content.cloud_cover_pct}, 0) AS cloud_cover_pct,
        {time meta.CreateTime} AS _kafka_timestamp,
        record_content
    FROM raw_objects
    WHERE raw_table = 'raw_weather_readings' AND content IS NOT NULL
)
