"""Staging: parse raw JSON into typed rows and deduplicate to one row per event or reading."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc_nulls_last,
    expr,
    lit,
    monotonically_increasing_id,
    row_number,
    struct,
    when,
    xxhash64,
)

from chargeyard.functions.json_text import JsonField, is_definitely_before, with_members
from chargeyard.functions.keys import surrogate_key
from chargeyard.operators.latest import keep_top_n_per_group
from chargeyard.sources.raw import CONTENT, METADATA

START, HEARTBEAT, END = EVENT_TYPES = ("SESSION_START", "HEARTBEAT", "SESSION_END")

LOAD_TIME = "_kafka_timestamp"
UNREADABLE = "unreadable"
UNSETTLED = "unsettled"
TEXT_HASH = "text_hash"

_CREATE_TIME = JsonField("CreateTime", "timestamp_ntz", LOAD_TIME)


def quarantine_payload() -> Column:
    """Return the struct to quarantine for a parsed row; null if the row is valid."""
    return when(~col("is_valid"), struct(CONTENT, METADATA, LOAD_TIME))


def text_hash() -> Column:
    return xxhash64(CONTENT)


def replace_raw_text_with_hash(parsed: DataFrame) -> DataFrame:
    """Add ``text_hash`` and null out the raw text of valid rows, which is most of their size."""
    raw_text_cols = {
        name: when(~col("is_valid"), col(name)) for name in (CONTENT, METADATA)
    }
    return parsed.withColumns({TEXT_HASH: text_hash(), **raw_text_cols})


@dataclass(frozen=True)
class RecordSpec:
    """Parsing and deduplication rules for one raw table."""

    raw_table: str
    staged_table: str
    id_column: str
    time_column: str
    key: tuple[str, ...]
    content: tuple[JsonField, ...]
    metadata: tuple[JsonField, ...] = (_CREATE_TIME,)
    # Deduplication keeps the row highest in these columns; the greater raw text breaks ties.
    precedence: tuple[str, ...] = (LOAD_TIME,)
    defaults: Mapping[str, float | bool] = field(default_factory=dict)

    @property
    def content_columns(self) -> list[str]:
        return [json_field.column for json_field in self.content]

    @property
    def columns(self) -> list[str]:
        return [json_field.column for json_field in self.content + self.metadata]

    def parse(self, raw: DataFrame) -> DataFrame:
        """Add ``is_valid`` and the typed columns to every raw row.

        Metadata is parsed first, so rows filtered out by load time skip the larger content parse.
        """
        with_metadata = with_members(raw, METADATA, self.metadata)
        return with_members(with_metadata, CONTENT, self.content, valid="is_valid")

    def _versions(self) -> list[str]:
        """Return the deduplication keys, with the nearly unique timestamp first for faster sorts."""
        return list(dict.fromkeys([self.time_column, *self.key]))

    def _staged(self, deduplicated: DataFrame, *extra_cols: str) -> DataFrame:
        defaults = {
            name: coalesce(name, lit(value)) for name, value in self.defaults.items()
        }
        staged_id = surrogate_key(*self.key).alias(self.id_column)
        return deduplicated.withColumns(defaults).select(
            staged_id, *self.columns, *extra_cols
        )

    def winners(
        self,
        parsed: DataFrame,
        keep_text: bool = False,
        partition_cols: Sequence[str] = (),
    ) -> DataFrame:
        """Deduplicate valid rows by key, add the surrogate key and apply defaults.

        No shuffle is needed if the input is partitioned by ``partition_cols`` derived from the key.
        """
        dedup_keys = [*self._versions(), *partition_cols]
        deduplicated = keep_top_n_per_group(
            parsed.filter("is_valid"), dedup_keys, [*self.precedence, CONTENT]
        )
        return self._staged(deduplicated, *([CONTENT] if keep_text else []))

    def winners_and_unreadable(
        self, parsed: DataFrame, keep_text: bool = False
    ) -> DataFrame:
        """Return ``winners`` plus all invalid rows, as ``unreadable`` structs, in a single pass."""
        is_valid = col("is_valid")
        flagged = parsed.withColumns(
            {
                UNREADABLE: quarantine_payload(),
                # Break ties between exact valid duplicates. Invalid ones tie and are all kept.
                "copy": when(is_valid, monotonically_increasing_id()),
            }
        )
        order_by = map(desc_nulls_last, [*self.precedence, CONTENT, "copy"])
        key_window = Window.partitionBy(*self._versions(), UNREADABLE)
        rank = F.rank().over(key_window.orderBy(*order_by))
        deduplicated = flagged.withColumn("place", rank).filter("place = 1")
        return self._staged(deduplicated, *([CONTENT] if keep_text else []), UNREADABLE)

    def clear_winners(
        self, hashed: DataFrame, partition_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Deduplicate the output of ``replace_raw_text_with_hash``, flagging unresolved rows.

        The ``unsettled`` struct is set for invalid rows and for top-ranked ties that need the raw
        text as a tiebreaker; tied rows include their id and ``text_hash``. No shuffle is needed if
        the input is partitioned by ``partition_cols`` derived from the key.
        """
        key_window = Window.partitionBy(
            *self._versions(), CONTENT, METADATA, *partition_cols
        )
        # The default range frame extends to the last row of equal precedence.
        rank_window = key_window.orderBy(*map(desc_nulls_last, self.precedence))
        hashes_differ = F.min(TEXT_HASH).over(rank_window) != F.max(TEXT_HASH).over(
            rank_window
        )
        ranked = hashed.withColumns(
            {
                "place": row_number().over(rank_window),
                "tied": col("is_valid")
                & (F.rank().over(rank_window) == 1)
                & hashes_differ,
            }
        )
        is_unresolved = expr("tied OR NOT is_valid")
        tied_hash = when(col("tied"), col(TEXT_HASH))
        payload = struct(
            CONTENT, METADATA, LOAD_TIME, self.id_column, tied_hash.alias(TEXT_HASH)
        )
        candidates = ranked.filter(is_unresolved | (col("place") == 1))
        staged = self._staged(
            candidates, CONTENT, METADATA, TEXT_HASH, "tied", "is_valid"
        )
        return staged.select(
            self.id_column, *self.columns, when(is_unresolved, payload).alias(UNSETTLED)
        )

    def stage(self, raw: DataFrame) -> DataFrame:
        return self.winners(self.parse(raw))


EVENTS = RecordSpec(
    raw_table="raw_charger_sessions",
    staged_table="stg_sessions",
    id_column="event_id",
    time_column="event_timestamp",
    key=("station_id", "session_id", "event_timestamp", "event_type"),
    content=(
        JsonField("event_type", "string"),
        JsonField("station_id", "string"),
        JsonField("charger_id", "string"),
        JsonField("connector_type", "string"),
        JsonField("timestamp", "timestamp_ntz", "event_timestamp"),
        JsonField("session_id", "string"),
        JsonField("energy_kwh_cumulative", "double"),
        JsonField("power_kw", "double"),
        JsonField("soc_pct", "int"),
        JsonField("user_id_hash", "string"),
    ),
    metadata=(
        _CREATE_TIME,
        JsonField("offset", "bigint", "_kafka_offset"),
        JsonField("partition", "int", "_kafka_partition"),
    ),
    precedence=("_kafka_offset", LOAD_TIME, "_kafka_partition"),
)

WEATHER = RecordSpec(
    raw_table="raw_weather_readings",
    staged_table="stg_weather",
    id_column="weather_reading_id",
    time_column="reading_timestamp",
    key=("region_id", "reading_timestamp"),
    content=(
        JsonField("region_id", "string"),
        JsonField("timestamp", "timestamp_ntz", "reading_timestamp"),
        JsonField("temperature_c", "double"),
        JsonField("precipitation_mm", "double"),
        JsonField("wind_speed_kmh", "double"),
        JsonField("cloud_cover_pct", "int"),
    ),
    defaults={"precipitation_mm": 0.0, "wind_speed_kmh": 0.0, "cloud_cover_pct": 0},
)

PRICES = RecordSpec(
    raw_table="raw_grid_pricing",
    staged_table="stg_grid_pricing",
    id_column="pricing_id",
    time_column="pricing_timestamp",
    key=("zone_id", "pricing_timestamp"),
    content=(
        JsonField("zone_id", "string"),
        JsonField("timestamp", "timestamp_ntz", "pricing_timestamp"),
        JsonField("price_per_kwh_usd", "double"),
        JsonField("is_peak_hour", "boolean"),
    ),
    defaults={"is_peak_hour": False},
)

RECORD_SPECS = (EVENTS, WEATHER, PRICES)


def with_load_time(raw: DataFrame) -> DataFrame:
    """Add the load time without parsing the content."""
    return with_members(raw, METADATA, [_CREATE_TIME])


def may_be_loaded_since(cutoff: datetime) -> Column:
    """Return a cheap prefilter that keeps all rows whose load time is invalid or >= ``cutoff``."""
    return ~is_definitely_before(METADATA, _CREATE_TIME.name, cutoff)


def count_malformed_records(invalid: DataFrame) -> DataFrame:
    """Group rows that are not JSON objects by their raw text, counting duplicates as ``copies``."""
    return invalid.groupBy(CONTENT, METADATA, LOAD_TIME).agg(count("*").alias("copies"))
