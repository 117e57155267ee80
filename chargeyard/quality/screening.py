"""Quarantine rules for rows that would fail a data test, so that valid rows remain usable."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, lit, when

from chargeyard.models.staging import EVENT_TYPES

# Quarantine reasons and their SQL conditions, per table. The first match is recorded.
_QUARANTINE_RULES = {
    "dim_station": {
        "no_position": "latitude IS NULL OR longitude IS NULL",
        "no_capacity": "coalesce(nanvl(max_capacity_kw, 0), 0) <= 0",
    },
    "stg_sessions": {
        "unknown_station": "is_registered IS NULL",
        "unknown_event_type": f"event_type IS NULL OR event_type NOT IN {EVENT_TYPES}",
        "no_power": "power_kw IS NULL",
        "negative_power": "power_kw < 0",
        "negative_energy": "energy_kwh_cumulative < 0",
    },
    "stg_weather": {
        "no_region": "region_id IS NULL",
        "no_temperature": "temperature_c IS NULL",
    },
    "stg_grid_pricing": {
        "no_zone": "zone_id IS NULL",
        "no_price": "price_per_kwh_usd IS NULL",
    },
}

VALIDATED_MODELS = tuple(_QUARANTINE_RULES)


def with_quarantine_reason(
    table_name: str, df: DataFrame, stations: DataFrame | None = None
) -> DataFrame:
    """Add a ``reason`` column with each row's quarantine reason, or null for valid rows.

    Events are checked against ``stations``, which must already be validated.
    """
    checked_df = df
    if table_name == "stg_sessions":
        registered_df = stations.select("station_id", lit(True).alias("is_registered"))
        checked_df = df.join(registered_df, "station_id", "left")
    reasons = [
        when(expr(condition), reason)
        for reason, condition in _QUARANTINE_RULES[table_name].items()
    ]
    return checked_df.select(*df.columns, coalesce(*reasons).alias("reason"))
