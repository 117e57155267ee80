"""Nightly incremental loads that merge unprocessed raw rows into the warehouse."""

from collections.abc import Collection, Iterable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from chargeyard.functions.clock import timestamp_ntz_literal
from chargeyard.models.staging import EVENTS, LOAD_TIME, RECORD_SPECS, RecordSpec
from chargeyard.plans.catalog import STORED_MODELS, resolve_build_order
from chargeyard.plans.deliveries import Advance
from chargeyard.plans.incremental import Extra, IncrementalLoad, StaleStations
from chargeyard.plans.intake import LoadIngestor
from chargeyard.plans.registry import get_tracked_change_versions, diff_stations
from chargeyard.plans.steps import run_steps
from chargeyard.plans.warehouse import MaintenancePolicy, Warehouse
from chargeyard.sources.raw import STATIONS, RawTables
from chargeyard.sources.scratch import materialize, scratch_scope
from chargeyard.sources.table import LOAD_NO, Table


def _plan_source_advances(
    raw: RawTables,
    warehouse: Warehouse,
    table_names: Collection[str],
    until: datetime | None,
) -> dict[str, Advance]:
    processed = warehouse.last_load().get("taken", {})
    sources = [
        kind.raw_table for kind in RECORD_SPECS if kind.staged_table in table_names
    ]
    return {
        name: Advance.plan(raw.deliveries(name), processed.get(name, {}), until)
        for name in sources
    }


def has_new_rows(
    raw: RawTables,
    warehouse: Warehouse,
    targets: Collection[str],
    until: datetime | None = None,
) -> bool:
    """Return whether there are unprocessed deliveries, without running a Spark job."""
    advances = _plan_source_advances(
        raw, warehouse, resolve_build_order(targets), until
    )
    return not all(advance.is_empty for advance in advances.values())


def _detect_stale_stations(
    ingestor: LoadIngestor, registry: DataFrame
) -> StaleStations | None:
    """Log registry changes and return the stale stations. Run before overwriting the dimension."""
    station_table = ingestor.warehouse.table("dim_station")
    change_log = ingestor.warehouse.registry_changes()
    if 0 < station_table.load_no < ingestor.load_no:
        changes_df = diff_stations(station_table.read(), ingestor.stations(registry))
        change_log.append(
            changes_df.withColumn(LOAD_NO, lit(ingestor.load_no)), ingestor.load_no
        )
    events = ingestor.versions(EVENTS.staged_table)
    if not (events.exists and change_log.has(ingestor.load_no)):
        return None
    versions_df = get_tracked_change_versions(change_log.read(ingestor.load_no))
    if versions_df.isEmpty():
        return None
    affected_events = events.read().join(versions_df, "station_id", "left_semi")
    return StaleStations(versions_df, events.periods_of(affected_events))


def _add_tied_versions(
    raw: RawTables, kind: RecordSpec, table: Table, parsed: DataFrame
) -> DataFrame:
    """Add the raw rows of stored versions that tie with new ones, since raw text breaks the tie."""
    join_key = struct(*kind.key, *kind.precedence)
    valid_df = parsed.filter("is_valid")

    def filter_tied_rows(df: DataFrame) -> DataFrame:
        return df.join(
            valid_df.select(join_key.alias("new")), join_key == col("new"), "left_semi"
        )

    load_time = coalesce(LOAD_TIME, timestamp_ntz_literal(datetime.max))
    since = (
        filter_tied_rows(table.read(table.periods_of(valid_df)))
        .agg(F.min(load_time))
        .first()[0]
    )
    if since is None:
        return parsed
    history_df = kind.parse(raw.skipping_before(kind.raw_table, since)).filter(
        load_time >= timestamp_ntz_literal(since)
    )
    return parsed.union(
        materialize(filter_tied_rows(history_df).select(parsed.columns))
    )


def _stage_new_rows(raw: RawTables, load: IncrementalLoad, kind: RecordSpec) -> None:
    """Merge new raw rows into the staging table, or stage all rows on the initial load."""
    ingestor = LoadIngestor(load.warehouse, load.number, load.screened)
    table_name = kind.staged_table
    load_state = load.warehouse.last_load()
    advance = Advance(**load_state["advances"][kind.raw_table])
    versions = ingestor.versions(table_name)
    is_initial_load = kind.raw_table not in load_state["taken"]
    if is_initial_load:
        if min(versions.load_no, load.warehouse.quarantine(kind).load_no) < load.number:
            ingestor.replace_versions(kind, raw, advance)
    elif versions.load_no < load.number:
        parsed = materialize(advance.parsed(raw, kind))
        ingestor.add_unreadable(kind, parsed)
        if advance.adds_to_earlier_deliveries:
            parsed = _add_tied_versions(raw, kind, versions, parsed)
        ingestor.merge_versions(kind, parsed)
    if load.screened and load.warehouse.table(table_name).load_no < load.number:
        _validate_load(ingestor, load, table_name, is_initial_load)


def _validate_load(
    ingestor: LoadIngestor,
    load: IncrementalLoad,
    table_name: str,
    is_initial_load: bool,
) -> None:
    """Validate the load's new and updated rows, and revalidate the events of changed stations."""
    versions = ingestor.versions(table_name)
    if is_initial_load or not load.can_merge(table_name):
        ingestor.screen_all(table_name, versions.read())
        return
    affected_df = versions.changes(with_retired=False)
    periods = versions.changed_periods
    if load.stale and table_name == EVENTS.staged_table:
        affected_df = affected_df.unionByName(load.stale.rows_of(versions)).distinct()
        periods = periods.union(load.stale.periods)
    ingestor.screen_again(table_name, affected_df, periods)


def _begin_load(
    raw: RawTables,
    warehouse: Warehouse,
    table_names: list[str],
    until: datetime | None,
    policy: MaintenancePolicy,
    registry: DataFrame | None,
) -> None:
    """Checkpoint a new load's inputs before applying it, so a restart uses the same inputs."""
    last_load = warehouse.last_load()
    if "dim_station" in table_names:
        _registry_snapshot_table(warehouse).replace(registry)
    advances = _plan_source_advances(raw, warehouse, table_names, until)
    warehouse.record_load(
        upkeep=policy,
        load_no=last_load.get("load_no", 0) + 1,
        taken=last_load.get("taken", {}),
        tables=table_names,
        advances={name: vars(advance) for name, advance in advances.items()},
        resumable=True,
    )


def _registry_snapshot_table(warehouse: Warehouse) -> Table:
    return warehouse.custom_table(f"staging/{STATIONS}", ["station_id"])


def _has_registry_changed(warehouse: Warehouse, registry: DataFrame) -> bool:
    return not diff_stations(
        _registry_snapshot_table(warehouse).read(), registry
    ).isEmpty()


def _finish_load(
    raw: RawTables, warehouse: Warehouse, extras: Iterable[Extra]
) -> IncrementalLoad:
    load_state = warehouse.last_load()
    ingestor = LoadIngestor(
        warehouse,
        load_state["load_no"],
        screened=load_state["upkeep"] == MaintenancePolicy.SCREENED,
    )
    ingest_steps, stale_stations = {}, None
    if "dim_station" in load_state["tables"]:
        registry = _registry_snapshot_table(warehouse).read()
        stale_stations = _detect_stale_stations(ingestor, registry)
        ingest_steps["dim_station"] = partial(ingestor.replace_stations, registry)
    load = IncrementalLoad(
        warehouse, ingestor.load_no, stale=stale_stations, screened=ingestor.screened
    )
    ingest_steps |= {
        kind.staged_table: partial(_stage_new_rows, raw, load, kind)
        for kind in RECORD_SPECS
    }
    run_steps(raw.spark, load.steps(load_state["tables"], ingest_steps, extras))
    processed = load_state["taken"] | {
        name: advance["after"] for name, advance in load_state["advances"].items()
    }
    warehouse.record_load(
        upkeep=load_state["upkeep"], load_no=load.number, taken=processed
    )
    return load


def run_incremental_load(
    raw: RawTables,
    warehouse: Warehouse,
    targets: Collection[str] = STORED_MODELS,
    until: datetime | None = None,
    screened: bool = False,
    registry: DataFrame | None = None,
    acknowledgements: DataFrame | None = None,
    extras: Collection[Extra] = (),
) -> IncrementalLoad:
    """Resume any interrupted load, then run one load for the targets and their upstream tables.

    The load ingests exactly the raw rows that no earlier load has processed; ``until`` defers rows
    loaded at or after that time. With ``screened``, rows that would fail a data test are
    quarantined. ``registry`` overrides the registry in the raw folder. ``acknowledgements`` are
    merged into the stored ones and applied to the anomaly flags.
    """
    policy = MaintenancePolicy.SCREENED if screened else MaintenancePolicy.LOADED
    warehouse.refuse_upkeep(*(other for other in MaintenancePolicy if other != policy))
    warehouse.require_recorded_settings()
    implied_targets = {
        "dim_station": screened,
        "anomaly_flags": acknowledgements is not None,
    }
    table_names = resolve_build_order(
        [*targets, *(name for name, required in implied_targets.items() if required)]
    )
    if registry is None and "dim_station" in table_names:
        registry = raw[STATIONS]

    with scratch_scope(raw.spark):
        last_load = warehouse.last_load()
        load = (
            _finish_load(raw, warehouse, extras) if last_load.get("resumable") else None
        )
        if acknowledgements is not None:
            deduped_acks = acknowledgements.dropDuplicates(["ack_id"])
            warehouse.acknowledgements().merge(
                deduped_acks, warehouse.finished_loads() + 1
            )
        needs_new_load = (
            last_load.get("tables") != table_names
            or has_new_rows(raw, warehouse, table_names, until)
            or (
                acknowledgements is not None
                and warehouse.acknowledgements().changed_periods
            )
            or (registry is not None and _has_registry_changed(warehouse, registry))
        )
        if not needs_new_load:
            return load
        _begin_load(raw, warehouse, table_names, until, policy, registry)
        return _finish_load(raw, warehouse, extras)
