"""Ingestion of the charger message topic into the raw table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    current_timestamp,
    lit,
    struct,
    to_date,
    to_json,
    try_validate_utf8,
)
from pyspark.sql.streaming import StreamingQuery

from chargeyard.functions.clock import format_iso_timestamp, to_utc_ntz
from chargeyard.functions.json_text import JsonField, is_json_value, with_members
from chargeyard.models.staging import EVENTS
from chargeyard.sources.literals import create_local_df
from chargeyard.sources.raw import (
    UNLIMITED_FILE_AGE,
    CONTENT,
    LOAD_DATE,
    METADATA,
    RawTables,
)
from chargeyard.sources.table import AppendTable
from chargeyard.streaming import cached, start

BATCH_LIMIT = 5_000_000

_LANDED_METADATA = (
    JsonField("topic", "string"),
    JsonField("partition", "int", "partition_no"),
    JsonField("offset", "bigint", "message_offset"),
    JsonField("CreateTime", "timestamp_ntz", "create_time"),
)
_LEDGER_SCHEMA = """
    topic string, partition_no int, message_offset bigint, status string, record_content string,
    create_time timestamp_ntz"""


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Map records from Spark's Kafka source to the ``charger_messages`` schema."""
    return records.select(
        col("offset").alias("message_offset"),
        col("partition").alias("partition_no"),
        "topic",
        col("key").alias("message_key"),
        col("value").alias("message_value"),
        to_utc_ntz("timestamp").alias("sent_at"),
    )


def read_kafka(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    batch_limit: int = BATCH_LIMIT,
) -> DataFrame:
    """Stream a topic from the earliest offset. Needs Spark's Kafka connector on the classpath."""
    options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": batch_limit,
    }
    return from_kafka_records(
        spark.readStream.format("kafka").options(**options).load()
    )


def stream_backlog(
    messages: DataFrame, target: RawTables, batch_limit: int, source: str = "backlog"
) -> DataFrame:
    """Stream a stored backlog with at most ``batch_limit`` messages per micro-batch.

    A file stream cannot split a file, so the backlog is first spooled into files of that size.
    """
    spool = target.folder / f"spool/{source}"
    writer = messages.writeStream.trigger(availableNow=True).options(
        maxRecordsPerFile=batch_limit,
        checkpointLocation=f"{target.folder}/_checkpoints/spool-{source}",
    )
    writer.start(spool.path, "parquet").awaitTermination()
    reader = target.spark.readStream.schema(messages.schema)
    return reader.options(maxFilesPerTrigger=1, maxFileAge=UNLIMITED_FILE_AGE).parquet(
        spool.path
    )


def batch_size_table(target: RawTables) -> AppendTable:
    """Return the table that records the number of ``messages`` in each ingested batch."""
    return AppendTable(target.folder / "ledgers/message_batches")


def message_quarantine_table(target: RawTables) -> AppendTable:
    """Return the table of messages that are not valid UTF-8 or JSON, with their raw bytes."""
    return AppendTable(target.folder / "quarantine/charger_messages")


def start_ingest(
    messages: DataFrame,
    target: RawTables,
    trigger_interval: str | None = None,
    source: str = "backlog",
) -> StreamingQuery:
    """Append every message exactly once to either the raw table or the quarantine table.

    Each ``source`` that writes to the same target must have a unique name.
    """
    validated = messages.withColumns(
        {
            CONTENT: try_validate_utf8(col("message_value").cast("string")),
            "create_time": to_utc_ntz(current_timestamp()),
        }
    ).withColumn("is_readable", is_json_value(CONTENT))
    metadata = struct(
        format_iso_timestamp("create_time").alias("CreateTime"),
        col("message_offset").alias("offset"),
        col("partition_no").alias("partition"),
        "topic",
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        batch_name = f"{source}-{batch_id}"
        with cached(batch):
            loaded = batch.filter("is_readable").select(
                CONTENT,
                to_json(metadata).alias(METADATA),
                try_validate_utf8(col("message_key").cast("string")).alias(
                    "record_key"
                ),
                to_date("create_time").alias(LOAD_DATE),
            )
            target.sink(EVENTS.raw_table).append(loaded, batch_name)
            quarantined = batch.filter("NOT is_readable").drop(CONTENT, "is_readable")
            message_quarantine_table(target).append(quarantined, batch_name)
            size = batch.select(
                lit(batch_name).alias("name"), count("*").alias("messages")
            )
            batch_size_table(target).append(size, batch_name)

    return start(
        validated,
        process_batch,
        target.folder / f"_checkpoints/messages-{source}",
        trigger_interval,
    )


def read_ingest_ledger(target: RawTables) -> DataFrame:
    """Return every ingested message with its status, either loaded or quarantined."""
    if not message_quarantine_table(target).exists:
        return create_local_df(target.spark, [], _LEDGER_SCHEMA)
    loaded = with_members(target[EVENTS.raw_table], METADATA, _LANDED_METADATA)
    quarantined = message_quarantine_table(target).read()
    ledger = loaded.withColumn("status", lit("loaded")).unionByName(
        quarantined.withColumn("status", lit("quarantined")), allowMissingColumns=True
    )
    return ledger.select(
        "topic", "partition_no", "message_offset", "status", CONTENT, "create_time"
    )
