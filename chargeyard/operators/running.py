"""Global running totals that avoid moving the whole table into a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, spark_partition_id

from chargeyard.functions import ColumnOrName
from chargeyard.sources.literals import create_local_df
from chargeyard.sources.scratch import materialize


def with_running_total(
    df: DataFrame, order_by: Sequence[ColumnOrName], amount: Column, output_col: str
) -> DataFrame:
    """Add the cumulative sum of a non-null integer ``amount``, ordered by ``order_by``.

    Rows are range-partitioned evenly regardless of key distribution. Each partition's running sum
    is offset by the total of the preceding partitions. ``order_by`` must have no ties.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())
    )
    # Collects only one row per shuffle partition, regardless of table size.
    totals = sorted(partitioned.groupBy("_range").agg(F.sum(amount)).collect())
    prefix_sums = accumulate((total for _, total in totals), initial=0)
    offsets = create_local_df(
        df.sparkSession,
        zip((partition_id for partition_id, _ in totals), prefix_sums),
        "_range int, _start bigint",
    )
    window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned.join(broadcast(offsets), "_range")
        .withColumn(output_col, col("_start") + F.sum(amount).over(window))
        .drop("_range", "_start")
    )


def with_position(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Add consecutive global row numbers, starting at 1."""
    return with_running_total(df, order_by, lit(1), output_col)
