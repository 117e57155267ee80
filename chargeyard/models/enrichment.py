"""Enrich records with station attributes, weather and grid prices by station and timestamp.

These joins have no broadcast hints. The registry grows with the network and the feeds with time, so
Spark broadcasts them while they fit under the threshold and otherwise falls back to shuffle joins.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from chargeyard.functions.clock import interval_start
from chargeyard.models.staging import EVENTS, LOAD_TIME, PRICES, WEATHER, RecordSpec
from chargeyard.operators.latest import keep_top_n_per_group


@dataclass(frozen=True)
class Feed:
    """A feed that is polled for several sources at a fixed interval."""

    name: str
    kind: RecordSpec
    minutes: int
    source_column: str
    registry_column: str
    measures: tuple[str, ...]

    def attach(self, df: DataFrame, readings: DataFrame, time_col: str) -> DataFrame:
        """Add the measures of the reading whose timestamp equals each row's interval start."""
        keyed_readings = readings.withColumn("_interval", col(self.kind.time_column))
        return self._join(df, keyed_readings, time_col, self.measures)

    def attach_aligned(
        self, df: DataFrame, readings: DataFrame, time_col: str
    ) -> DataFrame:
        """Add the timestamp and measures of the last-loaded reading within each row's interval."""
        reading_time_col = self.kind.time_column
        aligned = readings.withColumn(
            "_interval", interval_start(reading_time_col, self.minutes)
        )
        latest = keep_top_n_per_group(
            aligned, ["_interval", self.source_column], [LOAD_TIME, reading_time_col]
        )
        return self._join(df, latest, time_col, (reading_time_col, *self.measures))

    def _join(
        self, df: DataFrame, readings: DataFrame, time_col: str, columns: Sequence[str]
    ) -> DataFrame:
        source_key = col(self.source_column).alias(self.registry_column)
        lookup = readings.select(source_key, "_interval", *columns)
        keyed = df.withColumn("_interval", interval_start(time_col, self.minutes))
        return keyed.join(lookup, [self.registry_column, "_interval"], "left").drop(
            "_interval"
        )


WEATHER_FEED = Feed(
    name="weather",
    kind=WEATHER,
    minutes=15,
    source_column="region_id",
    registry_column="grid_region",
    measures=("temperature_c", "precipitation_mm", "wind_speed_kmh"),
)
PRICE_FEED = Feed(
    name="grid_pricing",
    kind=PRICES,
    minutes=5,
    source_column="zone_id",
    registry_column="utility_zone",
    measures=("price_per_kwh_usd", "is_peak_hour"),
)
FEEDS = (WEATHER_FEED, PRICE_FEED)

STATION_ATTRIBUTES = (
    "station_type",
    "pricing_tier",
    "max_capacity_kw",
    "total_connectors",
)
CONDITION_COLUMNS = WEATHER_FEED.measures + PRICE_FEED.measures


def with_station(df: DataFrame, stations: DataFrame, *columns: str) -> DataFrame:
    """Add registry columns; they are null for an unregistered station."""
    return df.join(stations.select("station_id", *columns), "station_id", "left")


def with_conditions(
    df: DataFrame,
    time_col: str,
    stations: DataFrame,
    weather: DataFrame,
    prices: DataFrame,
) -> DataFrame:
    """Add the station's attributes and its weather and price at ``time_col``."""
    enriched = with_station(
        df, stations, "grid_region", "utility_zone", *STATION_ATTRIBUTES
    )
    return PRICE_FEED.attach(
        WEATHER_FEED.attach(enriched, weather, time_col), prices, time_col
    )


def sessions_enriched(
    events: DataFrame, stations: DataFrame, weather: DataFrame, prices: DataFrame
) -> DataFrame:
    """Enrich staged events with station attributes and the weather and price at event time."""
    enriched = with_conditions(events, "event_timestamp", stations, weather, prices)
    return enriched.select(
        "event_id", *EVENTS.content_columns, *STATION_ATTRIBUTES, *CONDITION_COLUMNS
    )


def align_conditions(
    events: DataFrame, stations: DataFrame, weather: DataFrame, prices: DataFrame
) -> DataFrame:
    """Return weather and price per event, matching readings anywhere within its interval."""
    enriched = with_station(
        events.select(*EVENTS.key), stations, "grid_region", "utility_zone"
    )
    columns = list(EVENTS.key)
    for feed, readings in ((WEATHER_FEED, weather), (PRICE_FEED, prices)):
        enriched = feed.attach_aligned(enriched, readings, "event_timestamp")
        columns += [feed.kind.time_column, *feed.measures]
    return enriched.select(*columns)
