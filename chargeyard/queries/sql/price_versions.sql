SELECT
    md5(concat_ws('|',
        concat_ws(':', strlen(zone_id), zone_id),
        concat_ws(':', strlen(pricing_timestamp::VARCHAR), pricing_timestamp::VARCHAR)
    )) AS pricing_id,
    * EXCLUDE (record_content),
    row_number() OVER (
        PARTITION BY zone_id, pricing_timestamp
        ORDER BY _kafka_timestamp DESC NULLS LAST, record_content DESC
    ) AS place
FROM (
    SELECT
        {text content.zone_id} AS zone_id,
        {time content.timestamp} AS pricing_timestamp,
        {double content.price_per_kwh_usd} AS price_per_kwh_usd,
        coalesce({boolean content.is_peak_hour}, false) AS is_peak_hour,
        {time meta.CreateTime} AS _kafka_timestamp,
        record_content
    FROM raw_objects
    WHERE raw_table = 'raw_grid_pricing' AND content IS NOT NULL
)
