"""Streaming enrichment of charger messages with station, weather and price data."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from chargeyard.models.enrichment import (
    CONDITION_COLUMNS,
    STATION_ATTRIBUTES,
    with_conditions,
)
from chargeyard.models.staging import EVENTS
from chargeyard.plans.catalog import LOOKUPS, TableResolver
from chargeyard.plans.warehouse import Warehouse
from chargeyard.sources.table import AppendTable
from chargeyard.streaming import start


def enriched_message_table(warehouse: Warehouse) -> AppendTable:
    return AppendTable(warehouse.folder / "live/enriched_events")


def enrich_messages(raw_events: DataFrame, tables: TableResolver) -> DataFrame:
    """Join every valid message, including duplicates and corrections, to the lookup tables."""
    lookups = (tables[name] for name in LOOKUPS)
    events = EVENTS.parse(raw_events).filter("is_valid")
    return with_conditions(events, "event_timestamp", *lookups).select(
        *EVENTS.content_columns,
        *STATION_ATTRIBUTES,
        *CONDITION_COLUMNS,
        "_kafka_offset"
    )


def start_enrichment(
    raw_events: DataFrame,
    open_lookups: Callable[[], TableResolver],
    warehouse: Warehouse,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append enriched messages, reloading the lookups for each batch to pick up new readings."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        enriched_message_table(warehouse).append(
            enrich_messages(batch, open_lookups()), batch_id
        )

    return start(
        raw_events,
        process_batch,
        warehouse.folder / "_checkpoints/enriched_events",
        trigger_interval,
    )
