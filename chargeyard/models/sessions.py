"""Charging sessions, assembled from their start and end events."""

from os.path import commonprefix

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, floor

from chargeyard.functions.clock import MINUTES_PER_DAY, interval_index
from chargeyard.functions.numbers import zero_if_null
from chargeyard.models.enrichment import PRICE_FEED, with_conditions, with_station
from chargeyard.models.staging import END, START
from chargeyard.operators.groups import has_crowd, join_sharded
from chargeyard.sources.raw import CONTENT

SESSION_GROUP_KEY = ("station_id", "session_id")
SESSION_KEY = ("session_id", "station_id", "session_start", "session_end")

# Valid duration range for a completed session, measured in minute boundaries crossed.
SHORTEST_MINUTES = 1
LONGEST_MINUTES = MINUTES_PER_DAY - 1

SESSION_COLUMNS = (
    "session_id",
    "station_id",
    "charger_id",
    "connector_type",
    "session_start",
    "session_end",
    "user_id_hash",
    "duration_minutes",
    "energy_kwh",
    "start_soc_pct",
    "end_soc_pct",
)


def may_be_boundary() -> Column:
    """Return a raw-text prefilter that matches every start and end event.

    Their text always contains either the literal event type or a Unicode escape.
    """
    raw_text = col(CONTENT)
    return raw_text.contains(commonprefix([START, END])) | raw_text.contains("\\u")


def session_boundaries(events: DataFrame) -> DataFrame:
    """Return start and end events with non-null join keys and timestamps, adding a minute index."""
    boundaries = events.filter(col("event_type").isin(START, END)).dropna(
        subset=[*SESSION_GROUP_KEY, "event_timestamp"]
    )
    return boundaries.select(
        *SESSION_GROUP_KEY,
        "event_type",
        "event_timestamp",
        interval_index("event_timestamp", minutes=1).alias("minute"),
        "charger_id",
        "connector_type",
        "user_id_hash",
        "soc_pct",
        "energy_kwh_cumulative",
    )


def split_starts_and_ends(boundaries: DataFrame) -> tuple[DataFrame, DataFrame]:
    starts = boundaries.filter(col("event_type") == START).select(
        *SESSION_GROUP_KEY,
        "charger_id",
        "connector_type",
        "user_id_hash",
        col("event_timestamp").alias("session_start"),
        col("minute").alias("start_minute"),
        col("soc_pct").alias("start_soc_pct"),
    )
    ends = boundaries.filter(col("event_type") == END).select(
        *SESSION_GROUP_KEY,
        col("event_timestamp").alias("session_end"),
        col("minute").alias("end_minute"),
        col("soc_pct").alias("end_soc_pct"),
        zero_if_null("energy_kwh_cumulative").alias("energy_kwh"),
    )
    return starts, ends


def completed_sessions(boundaries: DataFrame) -> DataFrame:
    """Return every start/end pair of a session with a duration between a minute and a day.

    The join key includes the end day, so if a charger reuses a session id for months, each start
    is matched against only two days of events. Keys with many starts in one day are sharded.
    """
    starts, ends = split_starts_and_ends(boundaries)
    start_day = floor(col("start_minute") / MINUTES_PER_DAY)
    starts = starts.withColumn("end_day", explode(array(start_day, start_day + 1)))
    ends = ends.withColumn("end_day", floor(col("end_minute") / MINUTES_PER_DAY))
    join_keys = [*SESSION_GROUP_KEY, "end_day"]
    join_fn = join_sharded if has_crowd(starts, join_keys) else DataFrame.join
    return (
        join_fn(starts, ends, join_keys)
        .withColumn("duration_minutes", col("end_minute") - col("start_minute"))
        .filter(col("duration_minutes").between(SHORTEST_MINUTES, LONGEST_MINUTES))
        .select(*SESSION_COLUMNS)
    )


def _estimated_revenue() -> Column:
    return zero_if_null(col("energy_kwh") * col("price_per_kwh_usd")).alias(
        "estimated_revenue"
    )


def charging_sessions(
    sessions: DataFrame, stations: DataFrame, weather: DataFrame, prices: DataFrame
) -> DataFrame:
    """Build the session fact table: duration, energy, start conditions and estimated revenue."""
    return with_conditions(sessions, "session_start", stations, weather, prices).select(
        *SESSION_COLUMNS,
        "pricing_tier",
        "station_type",
        "temperature_c",
        "precipitation_mm",
        *PRICE_FEED.measures,
        _estimated_revenue(),
    )


def priced_sessions(
    sessions: DataFrame, stations: DataFrame, prices: DataFrame
) -> DataFrame:
    """Return the session fact columns needed for revenue reports, skipping the weather join."""
    enriched = with_station(sessions, stations, "pricing_tier", "utility_zone")
    return PRICE_FEED.attach(enriched, prices, "session_start").select(
        *SESSION_COLUMNS, "pricing_tier", "price_per_kwh_usd", _estimated_revenue()
    )
