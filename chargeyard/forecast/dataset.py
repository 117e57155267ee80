"""Feature cleaning and train/test splitting for the feature table."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from chargeyard.functions.clock import timestamp_ntz_literal
from chargeyard.models import SLOT
from chargeyard.models.features import CATEGORICAL_FEATURES, FEATURES, TARGET
from chargeyard.operators.running import with_position, with_running_total

IS_TEST = "is_test"
TRAIN_FRACTION = Fraction(4, 5)


def clean_features(df: DataFrame) -> DataFrame:
    """Cast the numeric features in ``df`` to double, replacing null, NaN and infinity with 0."""
    clean_exprs = {
        name: f"if(abs(double({name})) < double('inf'), double({name}), 0) AS {name}"
        for name in FEATURES
        if name not in CATEGORICAL_FEATURES
    }
    return df.selectExpr(*[clean_exprs.get(name, name) for name in df.columns])


def get_labelled_rows(dataset: DataFrame) -> DataFrame:
    """Return the rows with a non-null target, with their features cleaned."""
    return clean_features(dataset.filter(col(TARGET).isNotNull()))


def split_by_time(
    df: DataFrame, train_fraction: Fraction = TRAIN_FRACTION
) -> DataFrame:
    """Add ``is_test``, false for the first ``train_fraction`` of rows by slot and then station.

    To avoid a global sort, cumulative row counts locate the cutoff slot, ranking that slot's
    stations locates the first test row, and every row is compared with that row. The input is
    scanned three times, so it should be stored or materialized.
    """
    counts = df.groupBy(SLOT).agg(count("*").alias("rows"))
    counts = with_running_total(counts, [SLOT], col("rows"), "through")
    total = counts.agg(F.sum("rows")).first()[0]
    if not total:
        return df.withColumn(IS_TEST, lit(True))
    train_count = int(total * train_fraction)
    preceding_count = col("through") - col("rows")
    cutoff_df = counts.filter(
        (preceding_count <= train_count) & (col("through") > train_count)
    )
    cutoff_time, rank = cutoff_df.select(
        SLOT, train_count - preceding_count + 1
    ).first()

    slot = col(SLOT)
    cutoff = timestamp_ntz_literal(cutoff_time)
    stations = with_position(
        df.filter(slot == cutoff).select("station_id"), ["station_id"], "n"
    )
    first_test_station = stations.filter(col("n") == rank).first().station_id
    return df.withColumn(
        IS_TEST,
        (slot > cutoff)
        | ((slot == cutoff) & (col("station_id") >= first_test_station)),
    )
