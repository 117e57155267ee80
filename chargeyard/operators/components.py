"""Connected components by alternating large-star and small-star steps.

From Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of edges
never grows, and a chain of n nodes takes about log n iterations. Each step is a min aggregation
with map-side combine and a join that Spark splits when skewed, so no task holds a giant component.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from chargeyard.operators.groups import join_aggregate
from chargeyard.sources.scratch import materialize


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that node's smallest lower neighbor, if any."""
    min_neighbors = edges.groupBy(col("high").alias("low")).agg(
        F.min("low").alias("least")
    )
    new_low = coalesce("least", "low").alias("low")
    return join_aggregate(edges, min_neighbors, ["low"], "left").select("high", new_low)


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbors to the smallest of them."""
    min_neighbors = edges.groupBy("high").agg(F.min("low").alias("least"))
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return (
        join_aggregate(edges, min_neighbors, ["high"])
        .select(new_high, "least")
        .toDF("high", "low")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a lower neighbor has degree one."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("n")
    )
    return degrees.filter("is_high = 1 AND n > 1").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges ``(a, b)``, label each ``node`` with the smallest node of its ``component``.

    Nodes may be of any orderable type. The smallest node of each component has no output row.
    """
    edges = edges.filter(col("a") != col("b")).select(
        greatest("a", "b").alias("high"), least("a", "b").alias("low")
    )
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)).distinct())
    return edges.select(col("high").alias("node"), col("low").alias("component"))
