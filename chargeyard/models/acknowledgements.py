"""Resolve anomaly flags from operator acknowledgements, each covering a station and time range."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    floor,
    lit,
    log2,
    sequence,
    struct,
    when,
)

from chargeyard.functions.clock import interval_index

RESOLVE, REOPEN = "resolve", "reopen"

# Each bucket spans 16 ** level slots; the widest exceeds any possible timestamp range.
_LEVEL_BITS = 4
_LEVELS = range(1, 9)


def _bucket(timestamp_col: str) -> Column:
    return floor(interval_index(timestamp_col) / F.pow(2**_LEVEL_BITS, "level"))


def _bucket_latest_acknowledgements(acknowledgements: DataFrame) -> DataFrame:
    """Assign each time range's latest action to one or two buckets at the finest level that fits."""
    valid_acks = acknowledgements.filter(
        col("action").isin(RESOLVE, REOPEN) & (col("covers_from") < col("covers_to"))
    )
    n_slots = interval_index("covers_to") - interval_index("covers_from") + 2
    return (
        valid_acks.withColumnRenamed("anomaly_type", "only")
        .groupBy("station_id", "only", "covers_from", "covers_to")
        .agg(F.max(struct("acknowledged_at", "ack_id", "action")).alias("decision"))
        .withColumn("level", ceil(log2(n_slots) / _LEVEL_BITS).cast("int"))
        .withColumn(
            "bucket", explode(sequence(_bucket("covers_from"), _bucket("covers_to")))
        )
    )


def with_resolution(flags: DataFrame, acknowledgements: DataFrame) -> DataFrame:
    """Set ``is_resolved`` from each flag's latest matching action, with ties to the highest ``ack_id``.

    Also adds that ``ack_id`` and ``resolved_at``. The range join uses time buckets about as wide as
    each range, so a busy station's flags are neither compared with all of its ranges nor skewed
    into a single task.
    """
    covers_flag = (
        (col("detected_at") >= col("covers_from"))
        & (col("detected_at") < col("covers_to"))
        & (coalesce("only", "anomaly_type") == col("anomaly_type"))
    )
    decisions = (
        flags.withColumn("level", explode(lit(list(_LEVELS))))
        .withColumn("bucket", _bucket("detected_at"))
        .join(
            _bucket_latest_acknowledgements(acknowledgements),
            ["station_id", "level", "bucket"],
        )
        .filter(covers_flag)
        .groupBy("anomaly_id")
        .agg(F.max("decision").alias("decision"))
    )
    is_resolved = col("decision.action").eqNullSafe(RESOLVE)
    return (
        flags.join(decisions, "anomaly_id", "left")
        .withColumn("is_resolved", is_resolved)
        .select(
            *flags.columns,
            "decision.ack_id",
            when(is_resolved, col("decision.acknowledged_at")).alias("resolved_at"),
        )
    )
