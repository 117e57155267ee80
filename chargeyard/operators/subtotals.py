"""Single-pass aggregation at multiple levels of granularity."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, lit, when


def aggregate_by_scope(
    df: DataFrame, scopes: Mapping[str, Sequence[str]], measures: Sequence[Column]
) -> DataFrame:
    """Aggregate once per scope, grouping by the scope's columns and leaving the others null.

    Unlike grouping sets, a scope without columns yields a row even for empty input. It comes from
    an all-null placeholder row, so measures must ignore nulls: count a column, not ``*``.
    """
    group_cols = list(
        dict.fromkeys(name for columns in scopes.values() for name in columns)
    )
    scoped_df = df.withColumn("scope", explode(lit(list(scopes))))
    for name in group_cols:
        col_scopes = [scope for scope, columns in scopes.items() if name in columns]
        scoped_df = scoped_df.withColumn(
            name, when(col("scope").isin(col_scopes), col(name))
        )
    for scope, columns in scopes.items():
        if not columns:
            dummy_df = df.sparkSession.range(1, numPartitions=1).select(
                lit(scope).alias("scope")
            )
            scoped_df = scoped_df.unionByName(dummy_df, allowMissingColumns=True)
    return scoped_df.groupBy("scope", *group_cols).agg(*measures)
