"""Skew-tolerant joins that stay parallel when one key holds most of the rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

ROWS_PER_SHARD = 256


def join_aggregate(
    rows: DataFrame, aggregate: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to an aggregate on its grouping keys, in a way that lets Spark split a hot key.

    A window would send a whole group to one task. So would a plain join: it reuses the aggregate's
    partitioning, and adaptive query execution splits skewed partitions only when the join shuffles
    both sides itself. Packing the keys into a struct forces those shuffles.
    """
    join_key = struct(*keys)
    keyed_aggregate = aggregate.withColumn("_group", join_key).drop(*keys)
    return (
        rows.withColumn("_group", join_key)
        .join(keyed_aggregate, "_group", how)
        .drop("_group")
    )


def join_sharded(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Perform a salted many-to-many inner join that spreads hot keys over several tasks.

    Spark detects skew from a join's input size, but here the cost depends on its output size.
    Each key's left rows are therefore hashed into small shards, its right rows are replicated to
    every shard, and an explicit partition count prevents size-based coalescing.
    """
    shard_counts = left.groupBy(*keys).agg(
        ceil(count("*") / ROWS_PER_SHARD).alias("_shards")
    )
    salted = join_aggregate(left, shard_counts, keys).withColumn(
        "_shard", pmod(xxhash64(*left.columns), "_shards")
    )
    replicated = join_aggregate(right, shard_counts, keys).withColumn(
        "_shard", explode(sequence(lit(0), col("_shards") - 1))
    )
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = [*keys, "_shard"]
    salted, replicated = (
        df.drop("_shards").repartition(num_partitions, *keys)
        for df in (salted, replicated)
    )
    return replicated.hint("merge").join(salted, keys).drop("_shard")


def has_crowd(rows: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether any key has more than ``ROWS_PER_SHARD`` rows. Without such a hot key,
    sharding is not worth the extra shuffles, and a plain join gives the same result."""
    return (
        not rows.groupBy(*keys).count().filter(col("count") > ROWS_PER_SHARD).isEmpty()
    )
