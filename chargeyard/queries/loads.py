"""Nightly incremental warehouse loads: one per cutoff, then a final load for the remaining rows."""

from collections.abc import Iterator, Sequence
from datetime import datetime, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from chargeyard.functions.clock import timestamp_ntz_literal
from chargeyard.models.acknowledgements import with_resolution
from chargeyard.models.anomalies import FLAG_KEY
from chargeyard.models.enrichment import FEEDS
from chargeyard.models.staging import LOAD_TIME
from chargeyard.plans.catalog import LOOKUPS, STORED_MODELS
from chargeyard.plans.incremental import Extra, IncrementalLoad
from chargeyard.plans.lookback import LOOKBACK, lookback_table, merge_lookback
from chargeyard.plans.nightly import run_incremental_load
from chargeyard.plans.warehouse import Warehouse
from chargeyard.queries import NIGHTLY_CUTOFFS
from chargeyard.sources.raw import ACKNOWLEDGEMENTS, RawTables
from chargeyard.sources.table import LOAD_NO

Cutoffs = Sequence[datetime]


def _loads(
    data_dir: str,
    warehouse: Warehouse,
    cutoffs: Cutoffs,
    targets: Sequence[str],
    *extras: Extra
) -> Iterator[IncrementalLoad]:
    """Run and yield each pending load. The final load has no cutoff."""
    raw = RawTables(warehouse.spark, data_dir)
    for cutoff in (*cutoffs[warehouse.finished_loads() :], None):
        yield run_incremental_load(raw, warehouse, targets, cutoff, extras=extras)


def _run_incremental_loads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    cutoffs: Cutoffs,
    *targets: str
) -> Warehouse:
    *_, last_load = _loads(data_dir, Warehouse(spark, output_dir), cutoffs, targets)
    return last_load.warehouse


def warehouse_incremental_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs: Cutoffs = NIGHTLY_CUTOFFS,
) -> DataFrame:
    """Incrementally update all tables and return their row counts after each load."""
    row_counts = [
        load.warehouse.row_counts().select(
            lit(load.number).alias(LOAD_NO), "model", "row_count"
        )
        for load in _loads(
            data_dir, Warehouse(spark, output_dir), cutoffs, STORED_MODELS
        )
    ]
    return reduce(DataFrame.union, row_counts)


def stg_sessions_incremental(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs: Cutoffs = NIGHTLY_CUTOFFS,
) -> DataFrame:
    """Merge each load into the staged events and return each retained version with its load number."""
    warehouse = _run_incremental_loads(
        spark, data_dir, output_dir, cutoffs, "stg_sessions"
    )
    return warehouse.table("stg_sessions").read(with_load_no=True)


def stg_feeds_incremental(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs: Cutoffs = NIGHTLY_CUTOFFS,
) -> DataFrame:
    """Merge each load into the weather and price staging tables and return their union."""
    staging_tables = [feed.kind.staged_table for feed in FEEDS]
    warehouse = _run_incremental_loads(
        spark, data_dir, output_dir, cutoffs, *staging_tables
    )
    weather, prices = (
        warehouse.get(feed.kind.staged_table)
        .select(lit(feed.name).alias("feed"), *feed.kind.columns)
        .withColumnsRenamed(
            dict(zip(feed.kind.key, ("source_id", "reading_timestamp")))
        )
        for feed in FEEDS
    )
    readings = weather.unionByName(prices, allowMissingColumns=True)
    return readings.select(*readings.drop(LOAD_TIME).columns, LOAD_TIME)


def sessions_enriched_incremental(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs: Cutoffs = NIGHTLY_CUTOFFS,
) -> DataFrame:
    """Incrementally update the enriched events from new or revised events, weather and prices."""
    warehouse = _run_incremental_loads(
        spark, data_dir, output_dir, cutoffs, "sessions_enriched"
    )
    return warehouse.table("sessions_enriched").read()


def lookback_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs: Cutoffs = NIGHTLY_CUTOFFS,
    lookback: timedelta = LOOKBACK,
) -> DataFrame:
    """Merge enriched events within a lookback window, which is cheap but misses later arrivals."""
    input_tables = ["stg_sessions", *LOOKUPS]
    merge = partial(merge_lookback, lookback=lookback)
    *_, last_load = _loads(
        data_dir, Warehouse(spark, output_dir), cutoffs, input_tables, merge
    )
    return lookback_table(last_load.warehouse).read(with_load_no=True)


def station_utilization_incremental(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs: Cutoffs = NIGHTLY_CUTOFFS,
) -> DataFrame:
    """Incrementally update 15-minute utilization by recomputing the slots each load affects."""
    warehouse = _run_incremental_loads(
        spark, data_dir, output_dir, cutoffs, "station_utilization"
    )
    return warehouse.table("station_utilization").read()


def fact_utilization_incremental(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs: Cutoffs = NIGHTLY_CUTOFFS,
) -> DataFrame:
    """Incrementally update the utilization fact table, propagating late changes to neighbors."""
    warehouse = _run_incremental_loads(
        spark, data_dir, output_dir, cutoffs, "fact_utilization"
    )
    return warehouse.table("fact_utilization").read()


def charging_sessions_incremental(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs: Cutoffs = NIGHTLY_CUTOFFS,
) -> DataFrame:
    """Update the session fact table as starts, ends and corrections arrive in different loads."""
    warehouse = _run_incremental_loads(
        spark, data_dir, output_dir, cutoffs, "charging_sessions"
    )
    return warehouse.table("charging_sessions").read()


def anomaly_flags_incremental(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs: Cutoffs = NIGHTLY_CUTOFFS,
) -> DataFrame:
    """Incrementally update the anomaly flags and return those raised or withdrawn by each load."""
    warehouse = _run_incremental_loads(
        spark, data_dir, output_dir, cutoffs, "anomaly_flags"
    )
    return (
        warehouse.flag_changes().read().select(LOAD_NO, *FLAG_KEY, "severity", "change")
    )


def resolve_anomalies(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs: Cutoffs = NIGHTLY_CUTOFFS,
) -> DataFrame:
    """Apply operator acknowledgements and return a snapshot of the stored flags after each load."""
    raw = RawTables(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    snapshots = []
    for cutoff in (*cutoffs[warehouse.finished_loads() :], None):
        acks = raw[ACKNOWLEDGEMENTS]
        if cutoff:
            acks = acks.filter(col("acknowledged_at") < timestamp_ntz_literal(cutoff))
        load = run_incremental_load(
            raw, warehouse, ["anomaly_flags"], cutoff, acknowledgements=acks
        )
        flags = (
            warehouse.table("anomaly_flags")
            .read()
            .withColumn("stored", col("is_resolved"))
        )
        snapshots.append(
            with_resolution(flags, warehouse.acknowledgements().read()).select(
                lit(load.number).alias(LOAD_NO),
                *FLAG_KEY,
                "severity",
                col("stored").alias("is_resolved"),
                "ack_id",
                "resolved_at",
            )
        )
    return reduce(DataFrame.union, snapshots)
