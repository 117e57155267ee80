"""Streaming job that tracks open charging sessions.

An end event closes a session permanently, so ended sessions must be retained indefinitely. They are
stored in a separate insert-only table, which keeps the stream stateless.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit
from pyspark.sql.streaming import StreamingQuery

from chargeyard.functions.clock import timestamp_ntz_literal
from chargeyard.models.sessions import SESSION_GROUP_KEY
from chargeyard.models.staging import END, EVENT_TYPES, EVENTS, START
from chargeyard.plans.warehouse import Warehouse
from chargeyard.sources.scratch import materialize, scratch_scope
from chargeyard.sources.table import Table
from chargeyard.streaming import start
from chargeyard.streaming.live_tables import SESSION_ALLOWANCE, reason_to_set_aside

INACTIVITY_THRESHOLD = timedelta(hours=2)


def open_session_table(warehouse: Warehouse) -> Table:
    return warehouse.custom_table("live/open_sessions", SESSION_GROUP_KEY)


def ended_session_table(warehouse: Warehouse) -> Table:
    return warehouse.custom_table("live/ended_sessions", SESSION_GROUP_KEY)


def _aggregate_session_state(events: DataFrame) -> DataFrame:
    """Aggregate state per session. Duplicates do not affect it, so no deduplication is needed."""
    return events.groupBy(*SESSION_GROUP_KEY).agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        bool_or("has_start").alias("has_start"),
        bool_or("has_ended").alias("has_ended"),
    )


def _parse_session_events(
    raw_events: DataFrame, allowed_lateness: timedelta
) -> DataFrame:
    event_type = col("event_type")
    event_time = col("event_timestamp")
    return (
        EVENTS.parse(raw_events)
        .filter(
            reason_to_set_aside(allowed_lateness).isNull()
            & event_type.isin(*EVENT_TYPES)
        )
        .dropna(subset=SESSION_GROUP_KEY)
        .select(
            *SESSION_GROUP_KEY,
            event_time.alias("first_seen"),
            event_time.alias("last_seen"),
            (event_type == START).alias("has_start"),
            (event_type == END).alias("has_ended"),
        )
    )


def start_open_sessions(
    raw_events: DataFrame,
    warehouse: Warehouse,
    allowed_lateness: timedelta = SESSION_ALLOWANCE,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that keeps the open sessions table up to date."""

    def process_batch(events: DataFrame, batch_id: int) -> None:
        open_table = open_session_table(warehouse)
        ended_table = ended_session_table(warehouse)
        with scratch_scope(warehouse.spark):
            incoming = materialize(_aggregate_session_state(events))
            ended_table.merge(
                incoming.filter("has_ended").select(*SESSION_GROUP_KEY), batch_id + 1
            )
            stored = ended_table.read().withColumn("has_ended", lit(True))
            if open_table.exists:
                stored = stored.unionByName(open_table.read(), allowMissingColumns=True)
            stored = stored.join(incoming, list(SESSION_GROUP_KEY), "left_semi")
            updates = _aggregate_session_state(
                incoming.unionByName(stored, allowMissingColumns=True)
            )
            open_table.merge(updates, batch_id + 1, delete_when="has_ended")

    checkpoint = warehouse.folder / "_checkpoints/open_sessions"
    return start(
        _parse_session_events(raw_events, allowed_lateness),
        process_batch,
        checkpoint,
        trigger_interval,
    )


def with_inactivity_flag(
    sessions: DataFrame, as_of: datetime, threshold: timedelta = INACTIVITY_THRESHOLD
) -> DataFrame:
    """Flag open sessions that have been inactive for longer than ``threshold``."""
    return sessions.withColumn(
        "is_silent", col("last_seen") < timestamp_ntz_literal(as_of - threshold)
    )
