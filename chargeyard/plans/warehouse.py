"""Warehouse storage: one folder per layer, with one subfolder per table."""

from collections.abc import Iterable
from datetime import UTC, date, datetime
from enum import StrEnum
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from chargeyard.models.dimensions import Calendar
from chargeyard.models.sessions import SESSION_COLUMNS
from chargeyard.models.staging import LOAD_TIME, RecordSpec
from chargeyard.plans.catalog import (
    MODELS,
    STORED_MODELS,
    Settings,
    TableSource,
    TableResolver,
)
from chargeyard.sources.files import Journal, Location
from chargeyard.sources.raw import ACKNOWLEDGEMENTS, CONTENT, METADATA, RawTables
from chargeyard.sources.scratch import new_scratch_path
from chargeyard.sources.table import AppendTable, Table


def utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


class MaintenancePolicy(StrEnum):
    """How a warehouse is maintained, which determines the rows it contains."""

    LOADED = "loaded with all raw rows"
    SCREENED = "loaded with bad rows set aside"
    STREAMED = "kept by a stream"


class Warehouse:
    """A folder of materialized tables.

    ``folder`` defaults to a temporary folder that lasts for the lifetime of the application.
    ``settings`` defaults to the settings of the last load.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        settings: Settings | None = None,
    ):
        self.spark = spark
        self.folder = Location(spark, folder or new_scratch_path(spark))
        self.settings = settings or self.recorded_settings() or Settings()

    def in_session(self, spark: SparkSession) -> "Warehouse":
        """Return the same warehouse, using another Spark session's config for reads and writes."""
        return Warehouse(spark, self.folder.path, self.settings)

    def table(self, name: str) -> Table:
        model = MODELS[name]
        location = self.folder / f"{model.layer}/{name}"
        period_hours = self.settings.period_hours
        return Table(
            location, model.key, model.time_column, period_hours, model.sorted_by
        )

    def custom_table(
        self, path: str, key: Iterable[str], time_column: str | None = None
    ) -> Table:
        return Table(
            self.folder / path, list(key), time_column, self.settings.period_hours
        )

    def quarantine(self, kind: RecordSpec) -> Table:
        """Return the quarantine table for raw rows that are not valid JSON objects."""
        return self.custom_table(
            f"quarantine/{kind.raw_table}", (CONTENT, METADATA), LOAD_TIME
        )

    def screened_out(self, name: str) -> Table:
        """Return the quarantine table for rows that failed validation, each with its reason."""
        return self.custom_table(
            f"quarantine/{name}", MODELS[name].key, MODELS[name].time_column
        )

    def unscreened(self, name: str) -> Table:
        """Return the deduplicated, pre-validation staging table that corrections merge into."""
        model = MODELS[name]
        return self.custom_table(
            f"staging/{name}_unscreened", model.key, model.time_column
        )

    def acknowledgements(self) -> Table:
        """Return the table of operator actions on anomaly flags ingested so far."""
        return self.custom_table(f"staging/{ACKNOWLEDGEMENTS}", ["ack_id"])

    def registry_changes(self) -> AppendTable:
        """Return the log of stations added, removed or changed in each incremental load."""
        return AppendTable(self.folder / "marts/registry_changes")

    def flag_changes(self) -> AppendTable:
        """Return the log of anomaly flags raised or retracted by each incremental load."""
        return AppendTable(self.folder / "marts/anomaly_flag_changes")

    def get(self, name: str) -> DataFrame | None:
        """Return a model's stored rows, or None if it has not been built."""
        if name in STORED_MODELS and (table := self.table(name)).exists:
            return table.read()
        return None

    def tables(self, *preferred_sources: TableSource) -> TableResolver:
        return TableResolver(
            self.spark, *preferred_sources, self, settings=self.settings
        )

    def row_counts(self, names: Iterable[str] = STORED_MODELS) -> DataFrame:
        """Return the current row count of each table."""
        counts = [
            self.table(name)
            .read()
            .select(
                lit(name).alias("model"),
                lit(MODELS[name].layer).alias("layer"),
                count("*").alias("row_count"),
            )
            for name in names
        ]
        return reduce(DataFrame.union, counts)

    def register_views(self) -> None:
        """Register every built table as a temporary view of the same name for ``spark.sql``."""
        for name in STORED_MODELS:
            if (table := self.table(name)).exists:
                df = (
                    table.read_with_period_start()
                    if table.time_column
                    else table.read()
                )
                df.createOrReplaceTempView(name)

    def superseded_paths(self) -> list[str]:
        """List the paths of superseded data left by earlier runs, across all tables."""
        layers = [
            self.folder / name
            for name in self.folder.names()
            if not name.startswith("_")
        ]
        tables = [
            Table(layer / name, key=()) for layer in layers for name in layer.names()
        ]
        return sorted(
            path
            for table in tables
            if table.exists
            for path in table.superseded_paths()
        )

    def last_load(self) -> dict[str, Any]:
        """Return the metadata last written by ``record_load``; empty before the first load."""
        return Journal(self.folder / "_loads").latest

    def refuse_upkeep(self, *incompatible_policies: MaintenancePolicy) -> None:
        """Raise if the warehouse uses one of these policies, to avoid mixing incompatible rows."""
        if (policy := self.last_load().get("upkeep")) in incompatible_policies:
            raise ValueError(
                f"this job cannot write to {self.folder}, which is {policy}"
            )

    def require_recorded_settings(self) -> None:
        if self.recorded_settings() not in (None, self.settings):
            raise ValueError(
                f"{self.folder} was built with other settings, so it needs a rebuild"
            )

    def finished_loads(self) -> int:
        load_state = self.last_load()
        return load_state.get("load_no", 0) - load_state.get("resumable", False)

    def record_load(self, **metadata: Any) -> None:
        settings = {
            "radius_km": self.settings.radius_km,
            "first_day": self.settings.calendar.first_day.isoformat(),
            "days": self.settings.calendar.days,
            "period_hours": self.settings.period_hours,
        }
        Journal(self.folder / "_loads").add(metadata | {"settings": settings})

    def recorded_settings(self) -> Settings | None:
        if not (recorded := self.last_load().get("settings")):
            return None
        calendar = Calendar(date.fromisoformat(recorded["first_day"]), recorded["days"])
        return Settings(recorded["radius_km"], calendar, recorded["period_hours"])


def open_tables(spark: SparkSession, data_dir: str) -> TableResolver:
    """Return a table resolver for a folder containing raw tables, a built warehouse, or both."""
    warehouse, views = Warehouse(spark, data_dir), {}
    if (fact_df := warehouse.get("charging_sessions")) is not None:
        views = {
            "completed_sessions": fact_df.select(*SESSION_COLUMNS),
            "priced_sessions": fact_df,
        }
    return warehouse.tables(views, RawTables(spark, data_dir))
