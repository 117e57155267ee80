"""Full refresh: rebuild and overwrite every table from all raw rows."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame

from chargeyard.models.staging import RECORD_SPECS
from chargeyard.plans.catalog import (
    STORED_MODELS,
    TableResolver,
    resolve_build_order,
    get_stored_inputs,
)
from chargeyard.plans.deliveries import Advance
from chargeyard.plans.flags import apply_acknowledgements
from chargeyard.plans.intake import LoadIngestor
from chargeyard.plans.steps import Step, run_steps
from chargeyard.plans.warehouse import MaintenancePolicy, Warehouse
from chargeyard.sources.raw import STATIONS, RawTables
from chargeyard.sources.scratch import scratch_scope

_RECORD_KINDS_BY_TABLE = {spec.staged_table: spec for spec in RECORD_SPECS}


def _begin_build(warehouse: Warehouse, policy: MaintenancePolicy) -> int:
    """Allocate the next load number. An interrupted build is rerun under a new one, not resumed."""
    warehouse.refuse_upkeep(MaintenancePolicy.STREAMED)
    load_no = warehouse.last_load().get("load_no", 0) + 1
    warehouse.record_load(upkeep=policy, load_no=load_no)
    return load_no


def build_warehouse(
    raw: RawTables,
    warehouse: Warehouse,
    targets: Iterable[str] = STORED_MODELS,
    screened: bool = False,
) -> None:
    """Build the targets and all their upstream tables, each from its stored inputs.

    With ``screened``, stations and staged rows that would fail a data test are quarantined first.
    """
    names = resolve_build_order([*targets, "dim_station"] if screened else targets)
    policy = MaintenancePolicy.SCREENED if screened else MaintenancePolicy.LOADED
    ingestor = LoadIngestor(warehouse, _begin_build(warehouse, policy), screened)
    sources = [
        spec.raw_table for name, spec in _RECORD_KINDS_BY_TABLE.items() if name in names
    ]
    advances = {
        source: Advance.plan(raw.deliveries(source), {}, until=None)
        for source in sources
    }

    def write_table(name: str) -> None:
        if name == "dim_station":
            ingestor.replace_stations(raw[STATIONS])
        elif spec := _RECORD_KINDS_BY_TABLE.get(name):
            ingestor.replace_versions(spec, raw, advances[spec.raw_table])
            if screened:
                ingestor.screen_all(name, ingestor.versions(name).read())
        else:
            df = warehouse.tables().derive(name)
            df = (
                apply_acknowledgements(warehouse, df) if name == "anomaly_flags" else df
            )
            warehouse.table(name).replace(df, ingestor.load_no)

    steps = {
        name: Step(partial(write_table, name), get_stored_inputs(name, screened))
        for name in names
    }
    with scratch_scope(raw.spark):
        run_steps(raw.spark, steps)
    processed_deliveries = {
        source: advance.after for source, advance in advances.items()
    }
    warehouse.record_load(
        upkeep=policy, load_no=ingestor.load_no, taken=processed_deliveries
    )


def build_table(raw: RawTables, warehouse: Warehouse, name: str) -> DataFrame:
    """Build one table directly from the raw rows without storing intermediate tables."""
    if name in _RECORD_KINDS_BY_TABLE:
        build_warehouse(raw, warehouse, [name])
    else:
        load_no = _begin_build(warehouse, MaintenancePolicy.LOADED)
        with scratch_scope(raw.spark):
            df = TableResolver(raw.spark, raw, settings=warehouse.settings).derive(name)
            warehouse.table(name).replace(df, load_no)
    return warehouse.table(name).read()
