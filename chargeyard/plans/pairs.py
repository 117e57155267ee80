"""Refresh the stored neighbor pairs after a station registry change."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from chargeyard.models.spatial import station_pairs
from chargeyard.plans.warehouse import Warehouse


def refresh_pairs(warehouse: Warehouse, stations: DataFrame) -> DataFrame:
    """Overwrite the station pairs and return each with its ``change`` from the previous version."""
    table = warehouse.table("station_pairs")
    pairs = station_pairs(stations, warehouse.settings.radius_km)
    old_pairs = table.read() if table.exists else pairs.limit(0)
    table.replace(pairs, table.load_no)
    old_rank = col("old_rank")
    change_type = (
        when(old_rank.isNull(), "added")
        .when(old_rank != col("neighbor_rank"), "reranked")
        .otherwise("unchanged")
    )
    old_ranks = old_pairs.select(*table.key, col("neighbor_rank").alias("old_rank"))
    joined_df = table.read().join(old_ranks, table.key, "left")
    return joined_df.select(*pairs.columns, change_type.alias("change"))
