"""Dimension tables for the star schema."""

from dataclasses import dataclass
from datetime import date, datetime, time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    dayname,
    lit,
    minute,
    month,
    to_date,
    weekofyear,
    year,
)

from chargeyard.functions.clock import (
    SLOT_MINUTES,
    SLOTS_PER_DAY,
    add_minutes,
    calendar_columns,
    timestamp_ntz_literal,
    time_period,
)
from chargeyard.functions.keys import surrogate_key

GEOGRAPHY_COLUMNS = ("city", "state", "zip_code", "grid_region", "utility_zone")

# History is not tracked, so every station has the same validity period.
SCD_VALIDITY_DEFAULTS = {
    "valid_from": date(2026, 1, 1),
    "valid_to": date(9999, 12, 31),
    "is_current": True,
}


@dataclass(frozen=True)
class Calendar:
    """The date range covered by the date dimension and the daily reports."""

    first_day: date = date(2026, 7, 1)
    days: int = 30

    @property
    def slots(self) -> int:
        return self.days * SLOTS_PER_DAY

    def slot_start(self, index: Column | int) -> Column:
        """Return the start timestamp of the slot at the zero-based ``index``."""
        return add_minutes(
            timestamp_ntz_literal(datetime.combine(self.first_day, time())),
            index * SLOT_MINUTES,
        )


def dim_station(stations: DataFrame) -> DataFrame:
    """Return the station registry with SCD validity columns added."""
    return stations.withColumns(
        {name: lit(value) for name, value in SCD_VALIDITY_DEFAULTS.items()}
    )


def dim_geography(stations: DataFrame) -> DataFrame:
    """Return distinct locations and grid assignments, with a surrogate key based only on them."""
    locations = stations.select(*GEOGRAPHY_COLUMNS).distinct()
    return locations.select(
        surrogate_key(*GEOGRAPHY_COLUMNS).alias("geo_key"), *GEOGRAPHY_COLUMNS
    )


def dim_date_time(spark: SparkSession, calendar: Calendar = Calendar()) -> DataFrame:
    """Return one row per 15-minute slot of the calendar."""
    slot_col = "date_time_15min"
    calendar_cols = calendar_columns(slot_col)
    slots = spark.range(calendar.slots).select(
        calendar.slot_start(col("id")).alias(slot_col)
    )
    return slots.coalesce(1).withColumns(
        {
            "calendar_date": to_date(slot_col),
            "hour_of_day": calendar_cols["hour_of_day"],
            "minute_of_hour": minute(slot_col),
            "day_of_week": calendar_cols["day_of_week"],
            "day_name": dayname(slot_col),
            "week_of_year": weekofyear(slot_col),
            "month_num": month(slot_col),
            "year_num": year(slot_col),
            "is_weekend": calendar_cols["is_weekend"],
            "time_period": time_period(calendar_cols["hour_of_day"]),
        }
    )
