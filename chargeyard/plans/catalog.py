"""Catalog of warehouse tables with their dependencies, keys and partitioning."""

from collections.abc import Callable, Collection, Iterable
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession

from chargeyard.models import (
    SLOT,
    SLOT_KEY,
    anomalies,
    dimensions,
    enrichment,
    features,
    sessions,
    spatial,
    utilization,
)
from chargeyard.models.dimensions import Calendar
from chargeyard.models.staging import EVENTS, RECORD_SPECS
from chargeyard.sources.raw import STATIONS
from chargeyard.sources.scratch import materialize


@dataclass(frozen=True)
class Settings:
    """Warehouse-wide configuration."""

    radius_km: float = spatial.NEIGHBOR_RADIUS_KM
    calendar: Calendar = Calendar()
    # A load reads every period it affects: use days for nightly loads, hours for busy streams.
    period_hours: int = 24


@dataclass(frozen=True)
class Model:
    """A table definition. A model without a layer is a view and is computed on demand."""

    build: Callable[..., DataFrame]
    inputs: tuple[str, ...]
    layer: str | None = None
    key: tuple[str, ...] = ()
    time_column: str | None = None
    settings: tuple[str, ...] = ()
    # Inputs that the plan reads more than once, directly or through another input.
    rereads: tuple[str, ...] = ()
    # Cheap prefilter that keeps every raw event the model needs, to avoid parsing the rest.
    sieve: Callable[[], Column] | None = None
    # Selects the slots that need neighbor demand. Unless demand is stored, only these are computed.
    demand_of: Callable[[], Column] | None = None
    # Files are sorted by this column so that filters on it can skip non-matching pages.
    sorted_by: str | None = None


LOOKUPS = ("dim_station", "stg_weather", "stg_grid_pricing")

# In topological order: every model is listed after its inputs.
MODELS = {
    "dim_station": Model(
        dimensions.dim_station, (STATIONS,), "marts", key=("station_id",)
    ),
    **{
        spec.staged_table: Model(
            spec.stage,
            (spec.raw_table,),
            "staging",
            (spec.id_column,),
            spec.time_column,
        )
        for spec in RECORD_SPECS
    },
    "dim_geography": Model(
        dimensions.dim_geography, ("dim_station",), "marts", key=("geo_key",)
    ),
    "dim_date_time": Model(
        dimensions.dim_date_time,
        (),
        "marts",
        key=("date_time_15min",),
        settings=("calendar",),
    ),
    "sessions_enriched": Model(
        enrichment.sessions_enriched,
        ("stg_sessions", *LOOKUPS),
        "intermediate",
        key=("event_id",),
        time_column="event_timestamp",
    ),
    "station_utilization": Model(
        utilization.station_utilization,
        ("stg_sessions", "dim_station"),
        "intermediate",
        key=SLOT_KEY,
        time_column=SLOT,
    ),
    "station_pairs": Model(
        spatial.station_pairs,
        ("dim_station",),
        "intermediate",
        key=("focal_station_id", "neighbor_station_id"),
        settings=("radius_km",),
    ),
    "spatial_demand": Model(
        spatial.spatial_demand,
        ("station_utilization", "dim_station"),
        "intermediate",
        key=SLOT_KEY,
        time_column=SLOT,
        settings=("radius_km",),
        rereads=("station_utilization",),
    ),
    "session_boundaries": Model(
        sessions.session_boundaries, ("stg_sessions",), sieve=sessions.may_be_boundary
    ),
    "completed_sessions": Model(
        sessions.completed_sessions,
        ("session_boundaries",),
        rereads=("session_boundaries",),
    ),
    "priced_sessions": Model(
        sessions.priced_sessions,
        ("completed_sessions", "dim_station", "stg_grid_pricing"),
    ),
    "charging_sessions": Model(
        sessions.charging_sessions,
        ("completed_sessions", *LOOKUPS),
        "marts",
        key=sessions.SESSION_KEY,
        time_column="session_start",
    ),
    "fact_utilization": Model(
        utilization.fact_utilization,
        ("station_utilization", "spatial_demand", *LOOKUPS),
        "marts",
        key=SLOT_KEY,
        time_column=SLOT,
        rereads=("station_utilization",),
        sorted_by="station_id",
    ),
    "anomaly_flags": Model(
        anomalies.anomaly_flags,
        ("station_utilization", "spatial_demand", "dim_station"),
        "marts",
        key=("anomaly_id",),
        time_column="detected_at",
        demand_of=anomalies.may_overload,
        rereads=("station_utilization",),
    ),
    "ml_training_dataset": Model(
        features.ml_training_dataset,
        ("fact_utilization", "dim_station"),
        "ml_features",
        key=SLOT_KEY,
        time_column=SLOT,
        sorted_by="station_id",
    ),
}

STORED_MODELS = tuple(name for name, model in MODELS.items() if model.layer)


def get_stored_inputs(name: str, screened: bool = False) -> set[str]:
    """Return the stored tables that a model reads, resolving views recursively."""
    # Events are validated against the stations that passed screening.
    stored_inputs = (
        {"dim_station"} if screened and name == EVENTS.staged_table else set()
    )
    for source in MODELS[name].inputs:
        if source in STORED_MODELS:
            stored_inputs.add(source)
        elif source in MODELS:
            stored_inputs |= get_stored_inputs(source)
    return stored_inputs


def resolve_build_order(
    targets: Iterable[str], provided: Collection[str] = ()
) -> list[str]:
    """Return the targets and their stored upstream tables in build order, skipping ``provided``."""
    required = set(targets)
    if unknown := required.difference(STORED_MODELS):
        raise ValueError(f"no such tables: {', '.join(sorted(unknown))}")
    for name in reversed(STORED_MODELS):
        if name in required and name not in provided:
            required |= get_stored_inputs(name)
    return [name for name in STORED_MODELS if name in required and name not in provided]


class TableSource(Protocol):
    def get(self, name: str, /) -> DataFrame | None: ...


class TableResolver:
    """Resolves a table by name from the first source that has it, or derives it from its inputs."""

    def __init__(
        self,
        spark: SparkSession,
        *sources: TableSource,
        settings: Settings = Settings(),
    ):
        self.spark = spark
        self.settings = settings
        self._computed: dict[str, DataFrame] = {}
        self._sources = (self._computed, *sources)

    def get(self, name: str) -> DataFrame | None:
        candidates = (source.get(name) for source in self._sources)
        return next((df for df in candidates if df is not None), None)

    def __getitem__(self, name: str) -> DataFrame:
        df = self.get(name)
        return self.derive(name) if df is None else df

    def reusable(self, name: str) -> DataFrame:
        """Return the table for repeated reads, materializing it if it has to be derived."""
        df = self.get(name)
        if df is None:
            df = self._computed[name] = materialize(self.derive(name))
        return df

    def derive(self, name: str) -> DataFrame:
        """Compute a table from its inputs, whether or not a source has it."""
        if name not in MODELS:
            raise LookupError(f"table {name} is not available here")
        model, tables = MODELS[name], self
        if model.sieve and self.get(EVENTS.staged_table) is None:
            prefiltered = {
                EVENTS.raw_table: self[EVENTS.raw_table].filter(model.sieve())
            }
            tables = TableResolver(
                self.spark, prefiltered, self, settings=self.settings
            )
        if model.demand_of and self.get("spatial_demand") is None:
            slots = self.reusable("station_utilization")
            radius_km = self.settings.radius_km
            focal_slots = slots.filter(model.demand_of())
            demand = spatial.spatial_demand(
                slots, self["dim_station"], radius_km, only=focal_slots
            )
            tables = TableResolver(
                self.spark, {"spatial_demand": demand}, self, settings=self.settings
            )
        inputs = [
            tables.reusable(source) if source in model.rereads else tables[source]
            for source in model.inputs
        ]
        options = {
            setting: getattr(self.settings, setting) for setting in model.settings
        }
        return model.build(*(inputs or [self.spark]), **options)
