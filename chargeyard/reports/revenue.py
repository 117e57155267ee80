"""Revenue, margin and profit reports for completed sessions."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lead,
    lit,
    max_by,
    try_divide,
    when,
)

from chargeyard.functions import ColumnOrName
from chargeyard.functions.numbers import zero_if_null
from chargeyard.functions.tariff import ZONE_OFFSETS, tariff_period, tariff_price
from chargeyard.models.dimensions import Calendar
from chargeyard.models.enrichment import with_station
from chargeyard.models.sessions import SESSION_KEY
from chargeyard.operators.subtotals import aggregate_by_scope
from chargeyard.reports import STATION_AND_NETWORK

_TIER_SCOPES = {
    "station": ["pricing_tier", "station_id"],
    "tier": ["pricing_tier"],
    "network": [],
}


def _sum_or_zero(column: ColumnOrName) -> Column:
    return zero_if_null(F.sum(column))


def revenue_per_charger_day(
    sessions: DataFrame, calendar: Calendar = Calendar()
) -> DataFrame:
    """Compute revenue per charger per calendar day, by station and network-wide."""
    measures = [
        _sum_or_zero("estimated_revenue").alias("revenue"),
        count_distinct("charger_id").alias("chargers"),
        lit(calendar.days).cast("bigint").alias("calendar_days"),
    ]
    return aggregate_by_scope(sessions, STATION_AND_NETWORK, measures).withColumn(
        "revenue_per_charger_day",
        try_divide("revenue", col("chargers") * col("calendar_days")),
    )


def revenue_by_tier(sessions: DataFrame) -> DataFrame:
    """Aggregate sessions, energy and revenue by station, with tier subtotals and a grand total."""
    measures = [
        count("session_id").alias("sessions"),
        (count("session_id") - count("price_per_kwh_usd")).alias("unpriced_sessions"),
        _sum_or_zero("energy_kwh").alias("energy_kwh"),
        _sum_or_zero("estimated_revenue").alias("revenue"),
    ]
    return aggregate_by_scope(sessions, _TIER_SCOPES, measures)


def _with_tariff(
    sessions: DataFrame, stations: DataFrame, zone_offsets: Mapping[str, float]
) -> DataFrame:
    return (
        with_station(sessions, stations, "utility_zone")
        .withColumn("tariff_period", tariff_period("session_start"))
        .withColumn(
            "tariff_price", tariff_price("tariff_period", "utility_zone", zone_offsets)
        )
        .withColumn("tariff_revenue", col("energy_kwh") * col("tariff_price"))
    )


def tariff_comparison(
    sessions: DataFrame,
    stations: DataFrame,
    zone_offsets: Mapping[str, float] = ZONE_OFFSETS,
) -> DataFrame:
    """Compare each session's revenue at the feed price and at the time-of-use rate at its start."""
    return _with_tariff(sessions, stations, zone_offsets).select(
        *SESSION_KEY,
        "energy_kwh",
        "estimated_revenue",
        "tariff_period",
        "tariff_price",
        (col("tariff_period") == "on_peak").alias("tariff_is_peak"),
        "tariff_revenue",
    )


def margin_by_tier(
    sessions: DataFrame,
    stations: DataFrame,
    zone_offsets: Mapping[str, float] = ZONE_OFFSETS,
) -> DataFrame:
    """Compute the margin on energy sold at the feed price and bought at the time-of-use tariff.

    Unpriced sessions have unknown revenue. Their cost is reported as ``unpriced_cost`` and excluded
    from the margin, so that a price feed outage does not appear as a loss.
    """
    is_priced = col("price_per_kwh_usd").isNotNull()
    cost = col("tariff_revenue")
    measures = [
        count("session_id").alias("sessions"),
        count("price_per_kwh_usd").alias("priced_sessions"),
        _sum_or_zero(when(is_priced, col("energy_kwh"))).alias("priced_energy_kwh"),
        _sum_or_zero("estimated_revenue").alias("revenue"),
        _sum_or_zero(when(is_priced, cost)).alias("energy_cost"),
        _sum_or_zero(when(~is_priced, cost)).alias("unpriced_cost"),
    ]
    margin = col("revenue") - col("energy_cost")
    return aggregate_by_scope(
        _with_tariff(sessions, stations, zone_offsets), _TIER_SCOPES, measures
    ).withColumns(
        {
            "margin": margin,
            "margin_pct": try_divide(margin * 100, "revenue"),
            "margin_per_kwh": try_divide(margin, "priced_energy_kwh"),
        }
    )


def _build_price_intervals(retail_prices: DataFrame) -> DataFrame:
    """Build price validity intervals per tier, keeping the highest ``price_id`` per start time."""
    next_valid_from = lead("valid_from").over(
        Window.partitionBy("tier").orderBy("valid_from")
    )
    return (
        retail_prices.dropna()
        .groupBy(col("pricing_tier").alias("tier"), "valid_from")
        .agg(max_by("retail_price_per_kwh_usd", "price_id").alias("retail_price"))
        .withColumn("valid_to", next_valid_from)
    )


def profit_by_station(
    sessions: DataFrame, retail_prices: DataFrame, costs: DataFrame
) -> DataFrame:
    """Compute profit per station as retail revenue minus grid energy cost and operating costs.

    Retail and grid prices are taken as of the session start. A session missing either price is
    counted as unpriced and excluded from both revenue and energy cost.
    """
    start = col("session_start")
    join_condition = (
        (col("tier") == col("pricing_tier"))
        & (col("valid_from") <= start)
        & (col("valid_to").isNull() | (start < col("valid_to")))
    )
    is_priced = col("retail_price").isNotNull() & col("price_per_kwh_usd").isNotNull()
    priced_energy = when(is_priced, col("energy_kwh"))
    sales = (
        sessions.join(_build_price_intervals(retail_prices), join_condition, "left")
        .groupBy("station_id")
        .agg(
            count("*").alias("sessions"),
            count_if(~is_priced).alias("unpriced_sessions"),
            F.sum(priced_energy * col("retail_price")).alias("revenue"),
            F.sum(priced_energy * col("price_per_kwh_usd")).alias("energy_cost"),
        )
    )
    operating_costs = costs.select("cost_id", "station_id", "amount_usd").distinct()
    operating_costs = operating_costs.groupBy("station_id").agg(
        F.sum("amount_usd").alias("operating_cost")
    )
    profit = col("revenue") - col("energy_cost") - col("operating_cost")
    return (
        sales.join(operating_costs, "station_id", "full")
        .fillna(0)
        .withColumn("profit", profit)
    )
