"""Raw input tables, each stored as a Parquet file or folder named ``<table>.parquet``."""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from chargeyard.operators.spread import repartition_scan
from chargeyard.sources.files import Location
from chargeyard.sources.literals import create_local_df
from chargeyard.sources.table import AppendTable, Table

STATIONS = "station_metadata"
ACKNOWLEDGEMENTS = "anomaly_acknowledgements"

# The two JSON columns of a raw table.
CONTENT = "record_content"
METADATA = "record_metadata"

# Loaders partition raw tables by the date of CreateTime, so nightly loads can prune old partitions.
LOAD_DATE = "load_date"

# By default, a file stream ignores new files more than a week older than the latest it has seen.
UNLIMITED_FILE_AGE = "36500d"

SCHEMAS = {
    "raw_charger_sessions": "record_content string, record_metadata string, record_key string",
    "raw_weather_readings": "record_content string, record_metadata string",
    "raw_grid_pricing": "record_content string, record_metadata string",
    STATIONS: """
        station_id string, station_name string, latitude double, longitude double, city string,
        state string, zip_code string, grid_region string, utility_zone string,
        max_capacity_kw double, total_connectors int, pricing_tier string, station_type string,
        install_date date""",
    "charger_messages": """
        message_offset bigint, partition_no int, topic string, message_key binary,
        message_value binary, sent_at timestamp_ntz""",
    "fact_predictions_raw": """
        station_id string, prediction_timestamp timestamp_ntz, predicted_utilization_pct double,
        prediction_lower_80 double, prediction_upper_80 double, model_version string,
        predicted_at timestamp_ntz""",
    ACKNOWLEDGEMENTS: """
        ack_id bigint, station_id string, anomaly_type string, covers_from timestamp_ntz,
        covers_to timestamp_ntz, action string, acknowledged_at timestamp_ntz,
        operator_id string""",
    "retail_prices": """
        price_id bigint, pricing_tier string, valid_from timestamp_ntz,
        retail_price_per_kwh_usd double""",
    "station_costs": """
        cost_id bigint, station_id string, cost_date date, cost_type string, amount_usd double""",
}


class RawTables:
    """Provides access to a folder of input tables, read with explicit schemas."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = Location(spark, folder)

    def location(self, name: str) -> Location:
        return self.folder / f"{name}.parquet"

    def get(self, name: str) -> DataFrame | None:
        """Read a table, or return None if ``name`` is not a known input table."""
        return self[name] if name in SCHEMAS else None

    def __getitem__(self, name: str) -> DataFrame:
        if name == STATIONS and (registry := self.registry()).exists:
            return registry.read()
        df = self.spark.read.schema(SCHEMAS[name]).parquet(self.location(name).path)
        return repartition_scan(df, METADATA) if METADATA in df.columns else df

    def deliveries(self, name: str) -> dict[str, str]:
        """Map each data file and batch folder of a raw table to its ``size@mtime`` signature."""
        signatures = self.location(name).stamps()
        return {
            entry: signature
            for entry, signature in signatures.items()
            if entry[0] not in "_."
        }

    def delivered(self, name: str, entries: Collection[str]) -> DataFrame:
        """Read the given data files and batch folders of a raw table."""
        table = self.location(name)
        if not entries:
            return create_local_df(self.spark, [], SCHEMAS[name])
        paths = (
            [table.path]
            if table.is_file()
            else [f"{table}/{entry}" for entry in entries]
        )
        reader = self.spark.read.schema(SCHEMAS[name]).option(
            "recursiveFileLookup", True
        )
        return repartition_scan(reader.parquet(*paths), METADATA)

    def skipping_before(self, name: str, cutoff: datetime) -> DataFrame:
        """Read a table, pruning any ``load_date`` partitions before the date of ``cutoff``."""
        df = self[name]
        if LOAD_DATE not in df.columns:
            return df
        return df.filter(col(LOAD_DATE).isNull() | (col(LOAD_DATE) >= cutoff.date()))

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a stream, processing files in order of modification time."""
        reader = self.spark.readStream.schema(SCHEMAS[name])
        reader = reader.options(recursiveFileLookup=True, maxFileAge=UNLIMITED_FILE_AGE)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # Use a glob so that the path can match either a single file or a folder.
        return reader.parquet(f"{self.folder}/{{{name}.parquet}}")

    def sink(self, name: str) -> AppendTable:
        """Return the append-only sink that loaders use to write to a raw table."""
        return AppendTable(self.location(name), partition_by=[LOAD_DATE])

    def registry(self) -> Table:
        """Return the station registry table. Once written, it overrides the raw Parquet input."""
        return Table(self.folder / STATIONS, key=["station_id"])
