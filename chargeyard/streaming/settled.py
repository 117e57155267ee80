"""Streaming job that appends each time slot once it is final.

The live tables emit a slot immediately and update it on every change. This job instead waits until
the load-time watermark passes the slot's end plus the allowed lateness, buffering readings in a
small table until then. Spark's built-in watermark could also delay the output, but it silently
drops late data, and a single far-future load time would advance it permanently. Here every reading
is either processed or quarantined.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from chargeyard.functions.clock import SLOT_MINUTES, add_minutes, timestamp_ntz_literal
from chargeyard.models import SLOT
from chargeyard.models.staging import EVENTS, LOAD_TIME
from chargeyard.models.utilization import get_power_readings, station_utilization
from chargeyard.plans.catalog import TableResolver
from chargeyard.plans.warehouse import Warehouse, utc_now
from chargeyard.sources.files import Journal
from chargeyard.sources.raw import CONTENT, METADATA
from chargeyard.sources.scratch import materialize, scratch_scope
from chargeyard.sources.table import AppendTable, Table
from chargeyard.streaming import start
from chargeyard.streaming.live_tables import SLOT_ALLOWANCE, reason_to_set_aside

LOAD_TIME_TOLERANCE = timedelta(minutes=10)


def finalized_slot_table(warehouse: Warehouse) -> AppendTable:
    return AppendTable(warehouse.folder / "live/settled_slots")


def pending_reading_table(warehouse: Warehouse) -> Table:
    return warehouse.custom_table("live/waiting_readings", EVENTS.key)


def rejected_row_table(warehouse: Warehouse) -> AppendTable:
    """Return the quarantine table of raw rows not counted in any slot, each with a ``reason``."""
    return AppendTable(warehouse.folder / "quarantine/unsettled_events")


@dataclass(frozen=True)
class SlotFinalizationJob:
    """A streaming job that appends each slot's utilization once the slot is final."""

    warehouse: Warehouse
    open_lookups: Callable[[], TableResolver]
    allowance: timedelta = SLOT_ALLOWANCE
    # Tolerance for records that arrive out of load-time order.
    disorder: timedelta = LOAD_TIME_TOLERANCE
    # Later load times do not advance the watermark. None means each batch's processing time.
    as_of: datetime | None = None

    def start(
        self, raw_events: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        events = EVENTS.parse(raw_events).withColumn(
            "reason", reason_to_set_aside(self.allowance)
        )
        checkpoint = self.warehouse.folder / "_checkpoints/settled_slots"
        return start(events, self._apply, checkpoint, trigger_interval)

    def _settled_by(self, watermark: str | None) -> Column:
        if watermark is None:
            return lit(False)
        final_at = add_minutes(SLOT, SLOT_MINUTES) + lit(self.allowance + self.disorder)
        return final_at <= timestamp_ntz_literal(datetime.fromisoformat(watermark))

    def _advance_clock(
        self, readings: DataFrame, batch_id: int
    ) -> tuple[Column, Column]:
        """Advance the watermark and return predicates for slots final before and after the batch.

        Retrying a batch returns the same predicates.
        """
        journal = Journal(self.warehouse.folder / "_checkpoints/settled_clock")
        if journal.latest.get("batch_id") != batch_id:
            eligible = readings.filter(
                col(LOAD_TIME) <= timestamp_ntz_literal(self.as_of or utc_now())
            )
            before = journal.latest.get("after")
            latest = eligible.agg(F.max(LOAD_TIME)).first()[0]
            after = max(
                filter(None, [before, latest and latest.isoformat()]), default=None
            )
            journal.add({"batch_id": batch_id, "before": before, "after": after})
        return self._settled_by(journal.latest["before"]), self._settled_by(
            journal.latest["after"]
        )

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        pending_table = pending_reading_table(self.warehouse)
        if pending_table.load_no > batch_id:
            return
        with scratch_scope(self.warehouse.spark):
            batch = materialize(batch)
            readings = get_power_readings(batch.filter("reason IS NULL"))
            was_final, is_final = self._advance_clock(readings, batch_id)
            late_readings = readings.filter(was_final).withColumn(
                "reason", lit("slot_settled")
            )
            rejected = batch.dropna(subset="reason").unionByName(
                late_readings.drop(SLOT)
            )
            rejected_row_table(self.warehouse).append(
                rejected.select(CONTENT, METADATA, "reason"), batch_id
            )

            accepted = readings.filter(~was_final).select(
                "is_valid", *EVENTS.columns, CONTENT, SLOT
            )
            accepted = (
                accepted.unionByName(pending_table.read())
                if pending_table.exists
                else accepted
            )
            finalized = accepted.filter(is_final)
            stations = self.open_lookups()["dim_station"]
            slots = station_utilization(EVENTS.winners(finalized), stations)
            finalized_slot_table(self.warehouse).append(slots, batch_id)
            pending_table.replace(accepted.filter(~is_final), batch_id + 1)
