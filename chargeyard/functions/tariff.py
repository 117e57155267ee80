"""Time-of-use tariff periods and prices."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, hour, lit, when

from chargeyard.functions import ColumnOrName, as_column

# Base rate in dollars per kWh for each tariff period.
RATES = {"off_peak": 0.06, "mid_peak": 0.10, "on_peak": 0.18}

# On-peak and off-peak hours; all other hours are mid-peak.
PERIOD_HOURS = {"on_peak": (16, 17, 18, 19, 20), "off_peak": (22, 23, 0, 1, 2, 3, 4, 5)}

# Offset added to the base rate per utility zone. Unlisted zones use the base rate.
ZONE_OFFSETS = {"ZONE_BIRCH": 0.01, "ZONE_CEDAR": -0.005}


def _lookup_amount(key: Column, amounts: Mapping[str, float]) -> Column:
    cases = [when(key == name, amount) for name, amount in amounts.items()]
    return coalesce(*cases, lit(0.0))


def tariff_period(timestamp: ColumnOrName) -> Column:
    cases = [
        when(hour(timestamp).isin(*hours), name) for name, hours in PERIOD_HOURS.items()
    ]
    return coalesce(*cases, lit("mid_peak"))


def tariff_price(
    period: ColumnOrName,
    zone: ColumnOrName,
    zone_offsets: Mapping[str, float] = ZONE_OFFSETS,
) -> Column:
    return F.round(
        _lookup_amount(as_column(period), RATES)
        + _lookup_amount(as_column(zone), zone_offsets),
        4,
    )
