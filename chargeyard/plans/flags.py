"""Incremental maintenance of stored anomaly flags: raise, withdraw, resolve and reopen."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from chargeyard.models.acknowledgements import with_resolution
from chargeyard.plans.history import compute_history_scope
from chargeyard.plans.warehouse import Warehouse
from chargeyard.sources.table import LOAD_NO


def apply_acknowledgements(warehouse: Warehouse, flags: DataFrame) -> DataFrame:
    """Set ``is_resolved`` on the flags from the stored acknowledgements."""
    if not (ack_table := warehouse.acknowledgements()).exists:
        return flags
    return with_resolution(flags, ack_table.read()).select(flags.columns)


def _diff_flags(
    warehouse: Warehouse,
    derive: Callable[..., DataFrame],
    changed_slots: DataFrame | None,
) -> DataFrame:
    table = warehouse.table("anomaly_flags")
    if changed_slots is None:
        expected = derive()
        stored = table.read() if table.exists else expected.limit(0)
    else:
        scope = compute_history_scope(
            warehouse.table("station_utilization"), changed_slots, rows_back=1
        )
        demand = warehouse.table("spatial_demand").read(scope.periods)
        flags = derive(station_utilization=scope.history, spatial_demand=demand)
        expected, stored = (
            scope.restrict(df, table) for df in (flags, table.read(scope.periods))
        )
    stored = stored.withColumns({"is_resolved": lit(False), "side": lit(-1)})
    change_type = when(col("side") > 0, "raised").otherwise("withdrawn")
    return (
        expected.withColumn("side", lit(1))
        .unionByName(stored)
        .groupBy(expected.columns)
        .agg(F.sum("side").alias("side"))
        .filter("side != 0")
        .select(*expected.columns, change_type.alias("change"))
    )


def merge_flags(
    warehouse: Warehouse,
    load_no: int,
    derive: Callable[..., DataFrame],
    changed_slots: DataFrame | None,
) -> None:
    """Write flag changes to the changelog, then merge from it so that log and table always agree.

    Without ``changed_slots``, all flags are recomputed. The resolution status of stored flags is
    refreshed for stations with new acknowledgements in this load.
    """
    table = warehouse.table("anomaly_flags")
    changelog = warehouse.flag_changes()
    if not changelog.has(load_no):
        changes = _diff_flags(warehouse, derive, changed_slots)
        changelog.append(changes.withColumn(LOAD_NO, lit(load_no)), load_no)
    updates = changelog.read(load_no).withColumn(
        "withdrawn", col("change") == "withdrawn"
    )
    updates = updates.drop("change", LOAD_NO)
    ack_table = warehouse.acknowledgements()
    if table.exists and ack_table.load_no > table.load_no:
        new_acks = ack_table.read(with_load_no=True).filter(
            col(LOAD_NO) > table.load_no
        )
        affected_flags = table.read().join(new_acks, "station_id", "left_semi")
        retained_flags = affected_flags.join(updates, "anomaly_id", "left_anti")
        updates = updates.unionByName(
            retained_flags.withColumn("withdrawn", lit(False))
        )
    table.merge(
        apply_acknowledgements(warehouse, updates), load_no, delete_when="withdrawn"
    )
