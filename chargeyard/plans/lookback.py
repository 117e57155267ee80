"""Merge enriched events within a fixed lookback window, skipping late-arriving data for speed."""

from datetime import timedelta

from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from chargeyard.functions.clock import timestamp_ntz_literal
from chargeyard.plans.incremental import IncrementalLoad
from chargeyard.plans.warehouse import Warehouse
from chargeyard.sources.table import TIMELESS, Table

LOOKBACK = timedelta(hours=2)


def lookback_table(warehouse: Warehouse) -> Table:
    return warehouse.custom_table(
        "intermediate/sessions_enriched_lookback", ["event_id"], "event_timestamp"
    )


def merge_lookback(load: IncrementalLoad, lookback: timedelta = LOOKBACK) -> None:
    """Enrich and upsert staged events newer than the target's latest event time minus ``lookback``.

    This reads one or two periods regardless of the load's contents. The tradeoff is that events,
    corrections and readings that arrive later than the lookback allows never reach this table.
    """
    target = lookback_table(load.warehouse)
    events = load.warehouse.table("stg_sessions")
    if target.load_no >= load.number:
        return
    periods, candidates_df = events.periods, events.read()
    if dated_periods := target.periods - {TIMELESS}:
        max_event_time = F.max("event_timestamp")
        watermark_df = target.read({max(dated_periods)}).agg(
            (max_event_time - lookback).alias("event_timestamp")
        )
        watermark, first_period = watermark_df.select(
            "event_timestamp", target.period()
        ).first()
        periods = {period for period in periods if period >= first_period}
        candidates_df = events.read(periods).filter(
            col("event_timestamp") > timestamp_ntz_literal(watermark)
        )
    enriched_df = load.derive("sessions_enriched", stg_sessions=candidates_df)
    target.merge(
        enriched_df, load.number, periods, replace_when=lambda new, stored: lit(True)
    )
