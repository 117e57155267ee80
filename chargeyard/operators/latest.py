"""Top-N selection per group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc_nulls_last, row_number

from chargeyard.functions import ColumnOrName


def keep_top_n_per_group(
    df: DataFrame, group_by: Sequence[ColumnOrName], order_by: Sequence[str], n: int = 1
) -> DataFrame:
    """Keep the top ``n`` rows of each group, sorted by ``order_by`` descending with nulls last.

    Spark applies a limit on ``row_number`` both before and after the shuffle, so each task
    shuffles at most ``n`` rows per group, regardless of group size.
    """
    window = Window.partitionBy(*group_by).orderBy(
        *[desc_nulls_last(name) for name in order_by]
    )
    ranked = df.withColumn("_place", row_number().over(window))
    return ranked.filter(col("_place") <= n).drop("_place")
