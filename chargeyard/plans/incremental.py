"""Propagate a load downstream from staging so that every table matches a full refresh.

Each table is updated from the rows that the load changed in its upstream tables, and then records
the load number. Rerunning a load skips tables already at that number, so a restart needs no other
recovery logic.
"""

import math
from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import dataclass, field
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, struct

from chargeyard.functions.clock import interval_start
from chargeyard.models import SLOT, SLOT_KEY
from chargeyard.models.enrichment import FEEDS
from chargeyard.models.sessions import (
    LONGEST_MINUTES,
    SESSION_GROUP_KEY,
    session_boundaries,
)
from chargeyard.models.spatial import filter_valid_positions, spatial_demand
from chargeyard.operators.proximity import with_grid_cells
from chargeyard.plans.catalog import resolve_build_order, get_stored_inputs
from chargeyard.plans.flags import merge_flags
from chargeyard.plans.steps import Step
from chargeyard.plans.warehouse import Warehouse
from chargeyard.sources.scratch import materialize
from chargeyard.sources.table import RowFilter, Table


class StaleStations(NamedTuple):
    """The old and new versions of changed station registry rows, and the periods in which those
    stations have events."""

    stations: DataFrame
    periods: Collection[int]

    def rows_of(self, table: Table) -> DataFrame:
        return table.read(self.periods).join(self.stations, "station_id", "left_semi")


def _slot_key(time: str) -> list[Column]:
    return [col("station_id"), interval_start(time).alias(SLOT)]


@dataclass(frozen=True)
class Reach:
    """The (station, slot) keys affected by a load, and the periods that cover them."""

    slots: DataFrame
    periods: set[int]

    def __or__(self, other: "Reach") -> "Reach":
        return Reach(self.slots.union(other.slots), self.periods | other.periods)

    def selection(self, time: str = SLOT) -> RowFilter:
        """Return a filter that keeps rows with an affected station and slot (null-safe match)."""
        keys = materialize(
            self.slots.select(struct(*SLOT_KEY).alias("reached")).distinct()
        )
        join_condition = struct(*_slot_key(time)) == col("reached")
        return lambda df: df.join(keys, join_condition, "left_semi")


class RecomputedRows(NamedTuple):
    """Recomputed rows that replace the stored rows selected by ``within`` in ``periods``."""

    rows: DataFrame
    periods: set[int]
    within: RowFilter


@dataclass(frozen=True)
class IncrementalLoad:
    """An incremental load into a warehouse, identified by its load number."""

    warehouse: Warehouse
    number: int
    # Externally provided tables, assumed to be static.
    given: Mapping[str, DataFrame] = field(default_factory=dict)
    stale: StaleStations | None = None
    screened: bool = False

    def steps(
        self,
        targets: Collection[str],
        loaders: Mapping[str, Callable[[], None]],
        extras: Iterable["Extra"] = (),
    ) -> dict[str, Step]:
        """Build steps for the targets and their upstream tables; ``loaders`` update the sources."""
        steps = {
            name: Step(
                loaders.get(name, partial(self._update, name)),
                get_stored_inputs(name, self.screened),
            )
            for name in resolve_build_order(targets, self.given)
        }
        for index, extra in enumerate(extras):
            steps[f"extra {index}"] = Step(partial(extra, self), after=targets)
        return steps

    def derive(self, name: str, **overrides: DataFrame) -> DataFrame:
        """Compute a model, overriding some of its inputs with the given subsets."""
        return self.warehouse.tables(overrides, self.given).derive(name)

    def stations(self) -> DataFrame:
        return self.warehouse.tables(self.given)["dim_station"]

    def readings(self, periods: Collection[int]) -> dict[str, DataFrame]:
        """Read stored weather and prices for ``periods``; rows only join within their period."""
        table_names = {feed.kind.staged_table for feed in FEEDS}.difference(self.given)
        return {name: self.warehouse.table(name).read(periods) for name in table_names}

    def changed(self, name: str) -> Reach:
        """Return the slots with rows inserted, updated or deleted, or whose station changed."""
        table = self.warehouse.table(name)
        scope = Reach(
            table.changes().select(_slot_key(table.time_column)), table.changed_periods
        )
        if self.stale:
            slots = self.stale.rows_of(table).select(_slot_key(table.time_column))
            scope |= Reach(slots, set(self.stale.periods))
        return scope

    def changed_or_read_anew(self, name: str) -> Reach:
        """Return ``changed`` plus each changed reading's slot at stations in its region or zone."""
        scopes = [self.changed(name)]
        for feed in (
            feed for feed in FEEDS if feed.kind.staged_table not in self.given
        ):
            table = self.warehouse.table(feed.kind.staged_table)
            join_key = col(feed.source_column).alias(feed.registry_column)
            readings = table.changes().select(
                join_key, interval_start(table.time_column).alias(SLOT)
            )
            station_slots = readings.distinct().join(
                self.stations(), feed.registry_column
            )
            scopes.append(Reach(station_slots.select(*SLOT_KEY), table.changed_periods))
        return reduce(Reach.__or__, scopes)

    def can_merge(self, name: str) -> bool:
        """Return whether the table exists and is exactly one load behind."""
        table = self.warehouse.table(name)
        return table.exists and table.load_no == self.number - 1

    def _update(self, name: str) -> None:
        table = self.warehouse.table(name)
        if table.load_no >= self.number:
            return
        if name == "anomaly_flags":
            scope = self.changed("station_utilization") | self.changed("spatial_demand")
            slots = scope.slots if self.can_merge(name) else None
            merge_flags(self.warehouse, self.number, partial(self.derive, name), slots)
        elif name in _RECOMPUTE_FUNCTIONS and self.can_merge(name):
            df, periods, row_filter = _RECOMPUTE_FUNCTIONS[name](self)
            table.merge(df, self.number, periods, within=row_filter)
        else:
            table.replace(self.derive(name), self.number)


# Hook that updates an additional table as part of a load, after the targets are up to date.
Extra = Callable[[IncrementalLoad], None]


def _recompute_enriched(load: IncrementalLoad) -> RecomputedRows:
    """Re-enrich the events in slots with a changed event or reading."""
    scope = load.changed_or_read_anew("stg_sessions")
    row_filter = scope.selection("event_timestamp")
    events = row_filter(load.warehouse.table("stg_sessions").read(scope.periods))
    df = load.derive(
        "sessions_enriched", stg_sessions=events, **load.readings(scope.periods)
    )
    return RecomputedRows(df, scope.periods, row_filter)


def _recompute_utilization(load: IncrementalLoad) -> RecomputedRows:
    """Re-aggregate each slot with a changed event from all of its events."""
    scope = load.changed("stg_sessions")
    row_filter = scope.selection()
    events = load.warehouse.table("stg_sessions").read(scope.periods)
    events = row_filter(events.withColumn(SLOT, interval_start("event_timestamp")))
    return RecomputedRows(
        load.derive("station_utilization", stg_sessions=events),
        scope.periods,
        row_filter,
    )


def _recompute_spatial_demand(load: IncrementalLoad) -> RecomputedRows:
    """Recompute demand for changed slots, and the same slots at stations in nearby grid cells."""
    scope = load.changed("station_utilization")
    stations = load.stations()
    radius_km = load.warehouse.settings.radius_km
    slots = load.warehouse.table("station_utilization").read(scope.periods)
    positions = filter_valid_positions(stations)
    # A moved or deleted station also affects the neighbors of its previous position.
    origins = (
        positions.union(filter_valid_positions(load.stale.stations))
        if load.stale
        else positions
    )
    cells = scope.slots.join(with_grid_cells(origins, radius_km), "station_id")
    cells = cells.select(SLOT, explode("reach").alias("cell"))
    neighbor_slots = slots.join(with_grid_cells(positions, radius_km), "station_id")
    neighbor_slots = neighbor_slots.join(cells, [SLOT, "cell"], "left_semi").select(
        *SLOT_KEY
    )
    row_filter = (scope | Reach(neighbor_slots, set())).selection()
    df = spatial_demand(slots, stations, radius_km, only=row_filter(slots))
    return RecomputedRows(df, scope.periods, row_filter)


def _recompute_fact(load: IncrementalLoad) -> RecomputedRows:
    """Recompute the slots whose utilization, neighbor demand, weather or price changed."""
    scope = load.changed_or_read_anew("station_utilization") | load.changed(
        "spatial_demand"
    )
    row_filter = scope.selection()
    inputs = {
        name: row_filter(load.warehouse.table(name).read(scope.periods))
        for name in ("station_utilization", "spatial_demand")
    }
    df = load.derive("fact_utilization", **inputs, **load.readings(scope.periods))
    return RecomputedRows(df, scope.periods, row_filter)


def _recompute_sessions(load: IncrementalLoad) -> RecomputedRows:
    """Recompute sessions with a changed start, end or reading from events within a day of it."""
    scope = load.changed_or_read_anew("stg_sessions")
    events, sessions = map(load.warehouse.table, ("stg_sessions", "charging_sessions"))
    offsets = range(math.ceil((LONGEST_MINUTES + 1) / (events.period_hours * 60)) + 1)
    start_periods = {period - offset for period in scope.periods for offset in offsets}
    end_periods = {period + offset for period in scope.periods for offset in offsets}
    affected_events = scope.selection("event_timestamp")(events.read(scope.periods))
    affected_sessions = session_boundaries(
        affected_events.unionByName(events.changes())
    )
    affected_sessions = materialize(
        affected_sessions.select(*SESSION_GROUP_KEY).distinct()
    )

    def row_filter(rows: DataFrame) -> DataFrame:
        return rows.join(affected_sessions, list(SESSION_GROUP_KEY), "left_semi")

    boundaries = materialize(
        row_filter(session_boundaries(events.read(start_periods | end_periods)))
    )
    df = load.derive(
        "charging_sessions",
        session_boundaries=boundaries,
        **load.readings(start_periods),
    )
    return RecomputedRows(
        df.filter(sessions.period().isin(list(start_periods))),
        start_periods,
        row_filter,
    )


_RECOMPUTE_FUNCTIONS = {
    "sessions_enriched": _recompute_enriched,
    "station_utilization": _recompute_utilization,
    "spatial_demand": _recompute_spatial_demand,
    "fact_utilization": _recompute_fact,
    "charging_sessions": _recompute_sessions,
}
