"""Arithmetic on timestamps without a time zone (``TIMESTAMP_NTZ``).

``date_trunc``, ``unix_timestamp`` and ``timestampdiff`` first convert to the session time zone,
which shifts timestamps around daylight saving transitions. Interval arithmetic does not, so it is
used throughout.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    dayofweek,
    expr,
    lit,
    pmod,
    translate,
    unix_micros,
    when,
)

from chargeyard.functions import ColumnOrName, as_column

SLOT_MINUTES = 15
SLOTS_PER_HOUR = 4
SLOTS_PER_DAY = 96
SLOTS_PER_WEEK = 672
MINUTES_PER_DAY = 1440

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND

# Inclusive hour range of each time-of-day period; all other hours are "overnight".
TIME_PERIODS = {
    "morning_commute": (6, 9),
    "midday": (10, 15),
    "evening_peak": (16, 19),
    "evening": (20, 22),
}

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def timestamp_ntz_literal(value: datetime) -> Column:
    """Return a ``TIMESTAMP_NTZ`` literal."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def epoch_micros(timestamp: ColumnOrName) -> Column:
    return call_function("div", as_column(timestamp) - expr(_EPOCH), expr(_MICROSECOND))


def to_utc_ntz(timestamp: ColumnOrName) -> Column:
    """Convert a time zone-aware timestamp to ``TIMESTAMP_NTZ`` in UTC."""
    return expr(_EPOCH) + expr(_MICROSECOND) * unix_micros(timestamp)


def format_iso_timestamp(timestamp: ColumnOrName) -> Column:
    """Format a UTC ``TIMESTAMP_NTZ`` as an ISO 8601 string."""
    return concat(
        translate(as_column(timestamp).cast("string"), " ", "T"), lit("+00:00")
    )


def interval_start(timestamp: ColumnOrName, minutes: int = SLOT_MINUTES) -> Column:
    """Round the timestamp down to a multiple of ``minutes``."""
    offset_micros = pmod(epoch_micros(timestamp), minutes * MICROS_PER_MINUTE)
    return as_column(timestamp) - expr(_MICROSECOND) * offset_micros


def interval_index(timestamp: ColumnOrName, minutes: int = SLOT_MINUTES) -> Column:
    """Return the index of the timestamp's interval; consecutive intervals differ by one."""
    micros = epoch_micros(timestamp)
    interval_micros = lit(minutes * MICROS_PER_MINUTE)
    return call_function("div", micros - pmod(micros, interval_micros), interval_micros)


def add_minutes(timestamp: ColumnOrName, minutes: Column | int) -> Column:
    return as_column(timestamp) + expr("INTERVAL '1' MINUTE") * minutes


def calendar_columns(timestamp: ColumnOrName) -> dict[str, Column]:
    """Return the hour, day of week (0 is Sunday) and weekend flag columns."""
    day_of_week = dayofweek(timestamp) - 1
    return {
        "hour_of_day": F.hour(timestamp),
        "day_of_week": day_of_week,
        "is_weekend": day_of_week.isin(0, 6),
    }


def time_period(hour: ColumnOrName) -> Column:
    cases = [
        when(as_column(hour).between(*hours), name)
        for name, hours in TIME_PERIODS.items()
    ]
    return coalesce(*cases, lit("overnight"))
