"""Partition tuning by input size: use all cores for small inputs, more tasks for large ones."""

import math

from pyspark.sql import DataFrame, SparkSession

# Default Parquet row group size. A row group is the smallest unit of a file that a task can read.
ROW_GROUP_BYTES = 128 * 2**20

# Target input size per shuffle partition, measured in Parquet bytes.
SHUFFLED_BYTES_PER_TASK = 32 * 2**20

_PARTITIONS = "spark.sql.shuffle.partitions"
# When set, adaptive query execution uses this instead of spark.sql.shuffle.partitions.
_INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def estimate_input_bytes(rows: DataFrame) -> int:
    """Return the size of the largest input from the plan statistics, without running a job."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return max(
        int(str(leaves.apply(i).computeStats().sizeInBytes()))
        for i in range(leaves.size())
    )


def repartition_scan(df: DataFrame, by: str) -> DataFrame:
    """Repartition a file scan across all cores if it would leave at least half of them idle.

    Use this before work that costs far more per row than a shuffle, such as parsing JSON. Splits
    can be smaller than a Parquet row group, in which case most are empty. A scan of many files or
    many bytes is returned unchanged, although Spark may plan only one split per core for it.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() > num_cores:
        return df
    estimated_splits = max(
        len(df.inputFiles()), estimate_input_bytes(df) / ROW_GROUP_BYTES
    )
    return df if 2 * estimated_splits > num_cores else df.repartition(num_cores, by)


def get_session_for_size(spark: SparkSession, input_bytes: int) -> SparkSession:
    """Return a session with enough shuffle partitions for ``input_bytes`` of Parquet.

    Spark coalesces small partitions but does not split those of an aggregate or a window, so with a
    fixed partition count the data per task grows with the input. If ``spark`` has too few, the
    count is raised on a copy of the session so that other jobs keep their settings.
    """
    num_tasks = math.ceil(input_bytes / SHUFFLED_BYTES_PER_TASK)
    if num_tasks <= int(
        spark.conf.get(_INITIAL_PARTITIONS, None) or spark.conf.get(_PARTITIONS)
    ):
        return spark
    conf = spark.conf.getAll | dict.fromkeys(
        [_PARTITIONS, _INITIAL_PARTITIONS], str(num_tasks)
    )
    session = spark.newSession()
    for key, value in conf.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    return session
