SELECT
    content IS NOT NULL AS is_valid,
    {text content.event_type} AS event_type,
    {text content.station_id} AS station_id,
    {text content.charger_id} AS charger_id,
    {text content.connector_type} AS connector_type,
    {time content.timestamp} AS event_timestamp,
    {text content.session_id} AS session_id,
    {double content.energy_kwh_cumulative} AS energy_kwh_cumulative,
    {double content.power_kw} AS power_kw,
    {int content.soc_pct} AS soc_pct,
    {text content.user_id_hash} AS user_id_hash,
    {time meta.CreateTime} AS _kafka_timestamp,
    {bigint meta.offset} AS _kafka_offset,
    {int meta.partition} AS _kafka_partition,
    record_content
FROM raw_objects
WHERE raw_table = 'raw_charger_sessions'
