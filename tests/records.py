"""Builders for input rows. All stations, sessions and readings in the tests are synthetic."""

import json
from collections.abc import Iterable
from dataclasses import dataclass, field
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession

from chargeyard.plans.catalog import Settings, TableResolver
from chargeyard.sources.raw import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "double": pa.float64(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

START = "SESSION_START"
HEARTBEAT = "HEARTBEAT"
END = "SESSION_END"


def july_time(time_of_day: str, day: int = 1) -> datetime:
    """Return the datetime for the given time and day in July 2026."""
    return datetime.fromisoformat(f"2026-07-{day:02d}T{time_of_day}")


def raw_row(content: dict | str, metadata: dict | str) -> dict:
    def serialize(value: dict | str) -> str:
        return (
            value
            if isinstance(value, str)
            else json.dumps(value, default=datetime.isoformat)
        )

    return {
        "record_content": serialize(content),
        "record_metadata": serialize(metadata),
    }


def event(
    time,
    kind=HEARTBEAT,
    station="A",
    session="s",
    power=10.0,
    offset=1,
    loaded=None,
    **members,
) -> dict:
    content = {
        "event_type": kind,
        "station_id": station,
        "session_id": session,
        "timestamp": time,
        "power_kw": power,
    }
    metadata = {"CreateTime": loaded or time, "offset": offset, "partition": 0}
    return raw_row(content | members, metadata)


def weather(time, region="north", temperature=20.0, loaded=None, **members) -> dict:
    content = {"region_id": region, "timestamp": time, "temperature_c": temperature}
    return raw_row(content | members, {"CreateTime": loaded or time})


def price(time, zone="ZONE_BIRCH", dollars=0.1, loaded=None, **members) -> dict:
    content = {"zone_id": zone, "timestamp": time, "price_per_kwh_usd": dollars}
    return raw_row(content | members, {"CreateTime": loaded or time})


def station(
    name, latitude=10.0, longitude=20.0, capacity=100.0, connectors=2, **overrides
) -> dict:
    return {
        "station_id": name,
        "latitude": latitude,
        "longitude": longitude,
        "max_capacity_kw": capacity,
        "total_connectors": connectors,
        "grid_region": "north",
        "utility_zone": "ZONE_BIRCH",
    } | overrides


def arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    columns = [column.split() for column in SCHEMAS[table_name].split(",")]
    schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in columns])
    return pa.Table.from_pylist(list(rows), schema)


def add_file(folder: Path | str, table_name: str, rows: Iterable[dict]) -> None:
    """Append rows to an input table as a new Parquet file."""
    table_dir = Path(folder) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        arrow_table(table_name, rows),
        table_dir / f"{len(list(table_dir.iterdir())):03d}.parquet",
    )


@dataclass
class Network:
    """Test data for a charging network, with rows for every input table."""

    events: list[dict] = field(default_factory=list)
    stations: list[dict] = field(default_factory=list)
    weather: list[dict] = field(default_factory=list)
    prices: list[dict] = field(default_factory=list)
    forecasts: list[dict] = field(default_factory=list)

    def by_table(self) -> dict[str, list[dict]]:
        return {
            "raw_charger_sessions": self.events,
            "station_metadata": self.stations,
            "raw_weather_readings": self.weather,
            "raw_grid_pricing": self.prices,
            "fact_predictions_raw": self.forecasts,
        }

    def write(self, folder: Path | str) -> str:
        """Append the rows to the input tables under `folder` and return its path."""
        for table_name, rows in self.by_table().items():
            add_file(folder, table_name, rows)
        return str(folder)

    def tables(
        self, spark: SparkSession, settings: Settings = Settings()
    ) -> TableResolver:
        """Return a resolver that derives tables on demand from in-memory inputs."""
        inputs = {
            table_name: spark.createDataFrame(
                arrow_table(table_name, rows), SCHEMAS[table_name]
            )
            for table_name, rows in self.by_table().items()
        }
        return TableResolver(spark, inputs, settings=settings)
